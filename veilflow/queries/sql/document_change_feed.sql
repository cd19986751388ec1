WITH usable AS (
    SELECT version_id, doc_id, lag(version_id) OVER (PARTITION BY doc_id ORDER BY version_id) AS previous_id
    FROM versions WHERE wrap_depth = 1
),
kept AS (
    SELECT origin_id, p.PatientId, (p.PatientName, p.City, p.PostCode, p.Disease)::VARCHAR AS unmasked, m AS shown
    FROM parsed p JOIN masked m USING (origin, origin_id, element_no)
    WHERE origin = 'store'
    QUALIFY row_number() OVER (PARTITION BY origin_id, p.PatientId ORDER BY element_no DESC) = 1
),
after AS (SELECT * FROM usable JOIN kept ON origin_id = version_id),
before AS (SELECT * FROM usable JOIN kept ON origin_id = previous_id),
changes AS (
    SELECT version_id, PatientId, doc_id, coalesce(after.shown, before.shown) AS shown,
        CASE WHEN before.unmasked IS NULL THEN 'insert' WHEN after.unmasked IS NULL THEN 'delete'
             ELSE 'update' END AS change_type
    FROM after FULL JOIN before USING (version_id, doc_id, PatientId)
    WHERE after.unmasked IS DISTINCT FROM before.unmasked
)
SELECT version_id, PatientId, doc_id, change_type, shown.City, shown.PostCode, shown.Disease, shown.Region FROM changes
