WITH directory AS (
    SELECT *, upper(regexp_replace(post_code, '[^A-Za-z0-9]', '', 'g')) AS code
    FROM lookups
    WHERE code <> ''
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY code)
)
SELECT DISTINCT record_id,
    CASE WHEN coalesce(canonical_code, '') = '' THEN 'missing'
         WHEN code IS NULL THEN 'unknown'
         WHEN country IS NULL OR country NOT IN ('England', 'Wales') THEN 'outside'
         WHEN records.city IS DISTINCT FROM directory.city THEN 'city_mismatch'
         ELSE 'ok' END AS verdict,
    directory.city AS expected_city
FROM records LEFT JOIN directory ON code = canonical_code
