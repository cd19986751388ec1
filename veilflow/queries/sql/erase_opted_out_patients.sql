SELECT * FROM masked_records ANTI JOIN opt_outs USING (patient_id)
