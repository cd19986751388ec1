WITH complete AS (
    SELECT *, lower(trim(patient_name, ' ')) AS name
    FROM records WHERE patient_id IS NOT NULL AND patient_name IS NOT NULL
)
SELECT record_id, 'full_postcode' AS leak FROM complete
WHERE regexp_full_match(regexp_replace(short_code, '[^A-Za-z0-9]', '', 'g'), '..+[0-9][A-Za-z]{2}')
UNION
SELECT record_id, 'name_in_city' FROM complete WHERE length(name) >= 3 AND contains(lower(city), name)
UNION
SELECT record_id, 'name_in_disease' FROM complete WHERE length(name) >= 3 AND contains(lower(disease), name)
UNION
SELECT record_id, 'postcode_in_disease' FROM complete
WHERE length(canonical_code) >= 5 AND contains(upper(regexp_replace(disease, '[^A-Za-z0-9]', '', 'g')), canonical_code)
