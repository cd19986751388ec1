SELECT
    CASE grouping(region, city, disease) WHEN 0 THEN 'region_city_disease' WHEN 2 THEN 'region_disease'
        WHEN 3 THEN 'region' WHEN 6 THEN 'disease' ELSE 'total' END AS grain,
    region, city, disease,
    CASE WHEN count(DISTINCT patient_id) >= 5 THEN count(DISTINCT patient_id) END AS n_patients
FROM masked_records
GROUP BY GROUPING SETS ((region, city, disease), (region, disease), (region), (disease), ())
HAVING count(*) > 0
