WITH known AS (
    SELECT city, post_code AS full_code,
        CASE WHEN strpos(post_code, ' ') > 1 THEN split_part(post_code, ' ', 1) ELSE post_code END AS short_code
    FROM eligible
),
classes AS (SELECT city, post_code, count(DISTINCT patient_id) AS n_patients FROM masked_records GROUP BY ALL)
SELECT classes.city, post_code, n_patients, count(DISTINCT full_code) AS n_by_postcode,
    count(DISTINCT full_code) FILTER (known.city = classes.city) AS n_by_both, n_by_both = 1 AS is_pinpointed
FROM classes LEFT JOIN known ON short_code = post_code
GROUP BY classes.city, post_code, n_patients
