SELECT message_id, sent_at::DATE AS sent_day, PatientId,
    CASE WHEN sent_day BETWEEN '2025-06-01' AND '2025-06-07' THEN 'REDACTED' ELSE PatientName END AS PatientName,
    City, PostCode, Disease, Region
FROM masked_messages
