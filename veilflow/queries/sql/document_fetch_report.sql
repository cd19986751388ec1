SELECT doc_id, version_id, status,
    CASE WHEN status IS NULL THEN 'no_answer'
         WHEN status <> 200 THEN 'http_error'
         WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
         WHEN wrap_depth IS DISTINCT FROM 1 THEN 'no_array'
         ELSE 'ok' END AS outcome,
    if(wrap_depth = 1, len(elements), 0) AS n_elements,
    if(wrap_depth = 1, coalesce(accepted, 0), 0) AS n_accepted,
    max(version_id) FILTER (wrap_depth = 1) OVER (PARTITION BY doc_id) AS last_ok_version_id
FROM versions
LEFT JOIN (SELECT origin_id, count(*) AS accepted FROM masked WHERE origin = 'store' GROUP BY 1)
    ON origin_id = version_id
QUALIFY is_latest
