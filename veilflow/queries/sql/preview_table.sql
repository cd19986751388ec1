SELECT * FROM output_table
ORDER BY PatientId DESC, City NULLS FIRST, PostCode NULLS FIRST, Disease NULLS FIRST
LIMIT 20
