SELECT * FROM patient_records WHERE disease IN ('Depression', 'Schizophrenia', 'Cancer', 'Diabetes', 'Hypertension')
