SELECT DISTINCT request_id, message_id, patient_id, requested_at, sent_at
FROM opt_outs JOIN masked_messages ON patient_id = PatientId
WHERE sent_at >= requested_at AND sent_at < requested_at + INTERVAL 7 DAY
