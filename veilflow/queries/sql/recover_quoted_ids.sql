WITH quoted AS (
    SELECT origin_id AS message_id,
        try_cast(regexp_extract(members[list_position(names, 'PatientId')], '^"(-?[0-9]+)"$', 1) AS INT) AS id
    FROM payload_members WHERE origin = 'topic'
)
SELECT message_id, id AS PatientId, 'XXXXX' AS PatientName, City, short_code AS PostCode, Disease,
    coalesce(listed_region, 'South England & Wales') AS Region
FROM messages JOIN quoted USING (message_id) LEFT JOIN listed_regions ON listed_city = City
WHERE reason = 'no_id' AND id IS NOT NULL AND messages.PatientName IS NOT NULL
