SELECT record_id,
    json_object('PatientId', patient_id, 'PatientName', patient_name, 'City', city, 'PostCode', post_code,
                'Disease', disease)::VARCHAR AS payload
FROM patient_records
