SELECT * EXCLUDE (sent_at) FROM masked_messages
QUALIFY count(DISTINCT PatientId) OVER (PARTITION BY City, PostCode) >= 5
