SELECT region AS old_region,
    CASE WHEN city IN ('York', 'Sheffield') THEN 'North England'
         WHEN city = 'Birmingham' THEN 'Mid-West England'
         ELSE region END AS new_region,
    count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
FROM masked_records
GROUP BY ALL
