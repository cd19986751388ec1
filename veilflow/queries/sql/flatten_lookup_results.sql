SELECT lookup_id,
    document ->> '$.result.postcode' AS postcode,
    document ->> '$.result.country' AS country,
    document ->> '$.result.admin_district' AS admin_district
FROM (SELECT lookup_id, try_cast(body AS JSON) AS document FROM location_responses)
