SELECT record_id, 'XXXXX' AS patient_name FROM patient_records
