-- Views that every statement in this folder may use.
WITH
-- In the escaped bytes, those outside a UTF-8 sequence are bracketed and then swapped for U+FFFD.
message_texts AS NOT MATERIALIZED (
    SELECT *, value::VARCHAR AS escaped,
        regexp_replace(escaped, '(\\x[CD].\\x[89AB].|\\xE.(?:\\x[89AB].){2}|\\xF[0-4](?:\\x[89AB].){3})|(\\x[89A-F].)',
                       '\1«\2»', 'g') AS bracketed,
        decode(regexp_replace(replace(bracketed, '«»', ''), '«....»', '\\xEF\\xBF\\xBD', 'g')::BLOB) AS payload
    FROM topic_messages
),
file_arrays AS NOT MATERIALIZED (
    SELECT file_id, json_extract(document, '$[*]')::VARCHAR[] AS elements
    FROM (SELECT *, try_cast(content AS JSON) AS document FROM array_files)
    WHERE json_type(document) = 'ARRAY'
),
versions AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(document, '$.record') = 'ARRAY' THEN 1
             WHEN json_type(document, '$.record.record') = 'ARRAY' THEN 2 END AS wrap_depth,
        (json_extract(document, '$.record[*]') || json_extract(document, '$.record.record[*]'))::VARCHAR[] AS elements,
        version_id = max(version_id) OVER (PARTITION BY doc_id) AS is_latest
    FROM (SELECT *, CASE WHEN status = 200 THEN try_cast(body AS JSON) END AS document FROM store_documents)
),
payloads AS NOT MATERIALIZED (
    SELECT 'topic' AS origin, message_id AS origin_id, 0 AS element_no, payload FROM message_texts
    UNION ALL
    SELECT 'files', file_id, generate_subscripts(elements, 1) - 1, unnest(elements) FROM file_arrays
    UNION ALL
    SELECT 'store', version_id, generate_subscripts(elements, 1) - 1, unnest(elements) FROM versions
),
-- Members are listed backwards so that a search finds the last of a repeated field.
payload_members AS NOT MATERIALIZED (
    SELECT origin, origin_id, element_no::INT AS element_no,
        list_reverse(json_keys(object)) AS names, list_reverse(json_extract(object, '$.*')) AS members
    FROM (
        SELECT *, coalesce(
            try_cast(payload AS JSON),
            try_cast(regexp_extract(payload, '(?s)^.*\}') AS JSON),
            try_cast(replace(payload, chr(39), '"') AS JSON)) AS object
        FROM payloads
    )
),
parsed AS NOT MATERIALIZED (
    SELECT origin, origin_id, element_no,
        list_filter(
            [try_cast(nullif(regexp_extract(members[place], '^-?[0-9]+$'), '') AS INT)
             FOR place IN generate_series(1, len(names)) IF names[place] = 'PatientId'],
            lambda id: id IS NOT NULL
        )[1] AS PatientId,
        members[list_position(names, 'PatientName')] ->> '$' AS PatientName,
        members[list_position(names, 'City')] ->> '$' AS City,
        members[list_position(names, 'PostCode')] ->> '$' AS PostCode,
        members[list_position(names, 'Disease')] ->> '$' AS Disease,
        PatientId IS NOT NULL AND PatientName IS NOT NULL AS is_accepted,
        CASE WHEN strpos(PostCode, ' ') > 1 THEN split_part(PostCode, ' ', 1) ELSE PostCode END AS short_code
    FROM payload_members
),
-- The standard region lists; every other city lies in South England & Wales.
listed_regions (listed_city, listed_region) AS (
    VALUES ('Liverpool', 'North England'), ('Manchester', 'North England'), ('Birmingham', 'North England'),
           ('Oxford', 'Mid-West England'), ('Cambridge', 'Mid-West England'), ('York', 'Mid-West England')
),
masked AS NOT MATERIALIZED (
    SELECT origin, origin_id, element_no, PatientId, 'XXXXX' AS PatientName, City, short_code AS PostCode, Disease,
        coalesce(listed_region, 'South England & Wales') AS Region
    FROM parsed LEFT JOIN listed_regions ON City = listed_city
    WHERE is_accepted
),
messages AS (
    SELECT m.*, p.* EXCLUDE (origin, origin_id, element_no),
        CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
             WHEN coalesce(PatientId::VARCHAR, PatientName, City, PostCode, Disease) IS NULL THEN 'unreadable'
             WHEN PatientId IS NULL THEN 'no_id'
             WHEN PatientName IS NULL THEN 'no_name' END AS reason
    FROM topic_messages m JOIN parsed p ON origin = 'topic' AND origin_id = message_id
),
masked_messages AS (
    SELECT message_id, sent_at, masked.* EXCLUDE (origin, origin_id, element_no)
    FROM topic_messages JOIN masked ON origin = 'topic' AND origin_id = message_id
),
output_table AS (
    SELECT * EXCLUDE (message_id, sent_at) FROM masked_messages
),
records AS (
    SELECT r.*,
        CASE WHEN strpos(post_code, ' ') > 1 THEN split_part(post_code, ' ', 1) ELSE post_code END AS short_code,
        upper(regexp_replace(post_code, '[^A-Za-z0-9]', '', 'g')) AS canonical_code,
        regexp_replace(trim(lower(patient_name), ' '), ' +', ' ', 'g') AS folded_name,
        coalesce(listed_region, 'South England & Wales') AS region
    FROM patient_records r LEFT JOIN listed_regions ON city = listed_city
),
masked_records AS (
    SELECT record_id, recorded_at, patient_id, 'XXXXX' AS patient_name, city, short_code AS post_code, disease, region
    FROM records
    WHERE patient_id IS NOT NULL AND records.patient_name IS NOT NULL
),
current_patients AS (
    SELECT * FROM masked_records
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, record_id DESC) = 1
),
lookups AS (
    SELECT lookup_id,
        document ->> '$.result.country' AS country,
        document ->> '$.result.admin_district' AS city,
        document ->> '$.result.postcode' AS post_code
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM location_responses WHERE status = 200)
),
eligible AS (
    SELECT * FROM lookups WHERE country IN ('England', 'Wales')
)
