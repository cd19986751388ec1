WITH by_postcode AS (
    SELECT *, count(*) OVER (PARTITION BY region, city, post_code) >= 5 AS in_first FROM current_patients
),
by_city AS (
    SELECT *, count(*) OVER (PARTITION BY region, city) >= 5 AS in_second FROM by_postcode WHERE NOT in_first
),
by_region AS (
    SELECT *, count(*) OVER (PARTITION BY region) >= 5 AS in_third FROM by_city WHERE NOT in_second
)
SELECT patient_id, 0 AS release_round, region, city, post_code, disease FROM by_postcode WHERE in_first
UNION ALL
SELECT patient_id, 1, region, city, '*', disease FROM by_city WHERE in_second
UNION ALL
SELECT patient_id, 2, region, '*', '*', disease FROM by_region WHERE in_third
