SELECT json_object('PatientId', patient_id, 'PatientName', patient_name, 'City', city, 'PostCode', post_code,
                   'Disease', disease)::VARCHAR AS payload,
    5 AS n_fields, patient_id, patient_name, city, post_code, disease
FROM patient_records
