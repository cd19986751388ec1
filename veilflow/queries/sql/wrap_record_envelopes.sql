WITH numbered AS (
    SELECT batch_id, record_id,
        ((row_number() OVER (PARTITION BY batch_id ORDER BY record_id) - 1) // 100)::INT AS envelope_no,
        json_object('PatientId', patient_id, 'PatientName', patient_name, 'City', city, 'PostCode', post_code,
                    'Disease', disease) AS record
    FROM patient_records
)
SELECT batch_id, envelope_no, count(*)::INT AS n_records,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id,
    json_object('record', list(record ORDER BY record_id))::VARCHAR AS body
FROM numbered
GROUP BY batch_id, envelope_no
