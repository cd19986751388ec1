WITH per_record AS (
    SELECT PatientId, count(*) FILTER (origin = 'files') AS in_files, count(*) FILTER (origin = 'store') AS in_store,
        count(*) FILTER (origin = 'topic') AS on_topic
    FROM parsed
    WHERE is_accepted
        AND (origin <> 'store' OR origin_id IN (SELECT version_id FROM versions WHERE is_latest AND wrap_depth = 1))
    GROUP BY PatientId, PatientName, City, PostCode, Disease
)
SELECT PatientId, sum(in_files)::BIGINT AS n_files, sum(in_store)::BIGINT AS n_store, sum(on_topic)::BIGINT AS n_topic,
    count(*) FILTER (on_topic = 0) AS n_unpublished, count(*) FILTER (in_files + in_store = 0) AS n_unsourced
FROM per_record
GROUP BY PatientId
