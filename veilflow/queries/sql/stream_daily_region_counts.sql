SELECT sent_at::DATE AS sent_day, Region, Disease, count(*) AS n_records, count(DISTINCT PatientId) AS n_patients
FROM masked_messages
GROUP BY ALL
