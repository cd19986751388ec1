SELECT patient_id AS PatientId, patient_name AS PatientName, city AS City, post_code AS PostCode,
    disease AS Disease, region AS Region
FROM masked_records
