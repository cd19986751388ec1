WITH known AS (
    SELECT post_code, arg_max(city, lookup_id) AS found FROM eligible WHERE city IS NOT NULL GROUP BY post_code
)
SELECT message_id, PatientId, 'XXXXX' AS PatientName, coalesce(found, m.City) AS City, short_code AS PostCode, Disease,
    coalesce(listed_region, 'South England & Wales') AS Region, found IS NOT NULL AS is_filled
FROM messages m
LEFT JOIN known ON post_code = CASE WHEN coalesce(m.City, '') = '' THEN m.PostCode END
LEFT JOIN listed_regions ON listed_city = coalesce(found, m.City)
WHERE is_accepted
