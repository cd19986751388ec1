SELECT * FROM patient_records WHERE patient_id IS NOT NULL AND patient_name IS NOT NULL
