SELECT * FROM current_patients
