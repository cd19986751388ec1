SELECT * FROM output_table ANTI JOIN opt_outs ON patient_id = PatientId
