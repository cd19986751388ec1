WITH flagged AS (
    SELECT *, [city, post_code, disease] IS DISTINCT FROM lag([city, post_code, disease]) OVER in_time AS is_start
    FROM (SELECT DISTINCT * FROM masked_records)
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY recorded_at, record_id)
),
numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY patient_id ORDER BY recorded_at, record_id)::BIGINT AS version_no
    FROM flagged
)
SELECT patient_id, version_no, city, post_code, disease, min(recorded_at) AS valid_from,
    lead(min(recorded_at)) OVER (PARTITION BY patient_id ORDER BY version_no) AS valid_to, count(*) AS n_records
FROM numbered
GROUP BY patient_id, version_no, city, post_code, disease
