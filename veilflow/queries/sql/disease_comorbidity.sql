WITH diagnoses AS (
    SELECT patient_id, disease, min(recorded_at) AS since, count(*) OVER (PARTITION BY disease) AS n
    FROM masked_records WHERE disease IS NOT NULL
    GROUP BY patient_id, disease
)
SELECT a.disease AS disease_a, b.disease AS disease_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) * (SELECT count(DISTINCT patient_id) FROM diagnoses) / (a.n * b.n) AS lift,
    count(*) FILTER (a.since < b.since) AS n_a_first, count(*) FILTER (a.since > b.since) AS n_b_first
FROM diagnoses a JOIN diagnoses b ON a.patient_id = b.patient_id AND a.disease < b.disease
GROUP BY a.disease, b.disease, a.n, b.n
HAVING count(*) >= 5
