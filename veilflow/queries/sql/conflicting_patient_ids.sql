WITH names AS (
    SELECT patient_id, count(DISTINCT record_id) AS n, min(recorded_at) AS first_seen
    FROM records
    WHERE patient_id IS NOT NULL AND folded_name <> ''
    GROUP BY patient_id, folded_name
)
SELECT patient_id, sum(n)::BIGINT AS n_records, count(*) AS n_names, max(n) AS top_name_records,
    list(first_seen ORDER BY first_seen)[2] AS first_conflict_at
FROM names
GROUP BY patient_id
HAVING n_names > 1
