SELECT * EXCLUDE (message_id, sent_at) FROM masked_messages
WHERE message_id IN (SELECT min(message_id) FROM messages GROUP BY PatientId, PatientName, City, PostCode, Disease)
