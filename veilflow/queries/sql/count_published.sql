SELECT count(*) AS n_reported, count(*) AS n_on_topic FROM patient_records
