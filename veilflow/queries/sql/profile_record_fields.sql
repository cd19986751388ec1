WITH names AS (SELECT ['patient_id', 'patient_name', 'city', 'post_code', 'disease'] AS list),
counts AS (
    SELECT field_name, value, count(*) AS n
    FROM (
        SELECT unnest((SELECT list FROM names)) AS field_name,
            unnest([patient_id::VARCHAR, patient_name, city, post_code, disease]) AS value
        FROM (SELECT DISTINCT * FROM patient_records)
    )
    GROUP BY ALL
)
SELECT field_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS n_blank,
    count(value) AS n_distinct,
    count(value) FILTER (n = 1) AS n_single,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    coalesce(max(length(value)), 0)::INT AS max_length
FROM (SELECT unnest(list) AS field_name FROM names) LEFT JOIN counts USING (field_name)
GROUP BY field_name
