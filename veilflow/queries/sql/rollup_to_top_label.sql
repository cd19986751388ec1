WITH RECURSIVE parents AS (
    SELECT list_member, arg_min(list_label, entry_id) AS parent FROM region_lists GROUP BY list_member
),
walks AS (
    SELECT city, count(DISTINCT record_id) AS n_records, [city] AS path, false AS is_cycle
    FROM patient_records GROUP BY city
    UNION ALL
    SELECT city, n_records, list_append(path, parent), list_contains(path, parent)
    FROM walks JOIN parents ON list_member = path[-1]
    WHERE NOT is_cycle
)
SELECT city, n_records,
    CASE WHEN len(path) = 1 THEN 'unlisted' WHEN is_cycle THEN 'cycle' ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN path[-1] END AS top_label,
    CASE WHEN NOT is_cycle THEN len(path) - 1 END::INT AS n_steps
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY city)
