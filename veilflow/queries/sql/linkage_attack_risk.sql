WITH known AS (
    SELECT * FROM parsed WHERE origin = 'store' AND PatientName IS NOT NULL
),
targets AS (
    SELECT *, coalesce(listed_region, 'South England & Wales') AS Region
    FROM parsed LEFT JOIN listed_regions ON City = listed_city WHERE origin = 'topic' AND is_accepted
),
attacks AS (
    SELECT 'id' AS attack, Region, PatientName, names FROM targets
    LEFT JOIN (SELECT PatientId, list(DISTINCT PatientName) AS names FROM known GROUP BY ALL) USING (PatientId)
    UNION ALL
    SELECT 'location', Region, PatientName, names FROM targets
    LEFT JOIN (SELECT City, short_code, list(DISTINCT PatientName) AS names FROM known GROUP BY ALL)
    USING (City, short_code)
    UNION ALL
    SELECT 'location_disease', Region, PatientName, names FROM targets
    LEFT JOIN (SELECT City, short_code, Disease, list(DISTINCT PatientName) AS names FROM known GROUP BY ALL)
    USING (City, short_code, Disease)
)
SELECT attack, Region, count(*) AS n_rows,
    count(*) FILTER (names IS NULL) AS n_unmatched,
    count(*) FILTER (len(names) > 1) AS n_ambiguous,
    count(*) FILTER (len(names) = 1 AND names[1] = PatientName) AS n_identified,
    count(*) FILTER (len(names) = 1 AND names[1] <> PatientName) AS n_wrong
FROM attacks GROUP BY attack, Region
