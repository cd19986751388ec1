SELECT record_id, patient_id, 'XXXXX' AS patient_name, 'XXXXX' AS city, short_code AS post_code,
    CASE WHEN disease IN ('Depression', 'Schizophrenia') THEN 'Mental'
         WHEN disease IN ('Diabetes', 'Hypertension') THEN 'Chronic'
         ELSE 'Other' END AS disease,
    region,
    CASE WHEN region IN ('North England', 'Mid-West England') THEN 'Upper' ELSE 'Lower' END AS territory
FROM records
