SELECT * EXCLUDE (message_id, sent_at), sent_at, message_id, count(*) OVER (PARTITION BY PatientId) AS n_messages
FROM masked_messages
QUALIFY row_number() OVER (PARTITION BY PatientId ORDER BY sent_at DESC, message_id DESC) = 1
