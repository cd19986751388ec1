SELECT record_id, patient_id,
    CASE WHEN regexp_full_match(canonical_code, '[A-Z]{1,2}[0-9][A-Z0-9]?') THEN canonical_code
         WHEN regexp_full_match(canonical_code, '[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}') THEN canonical_code[:-4]
    END AS post_code,
    CASE WHEN lower(trim(disease, ' ')) IN ('depression', 'schizophrenia', 'cancer', 'diabetes', 'hypertension')
            THEN upper(trim(disease, ' ')[1]) || lower(trim(disease, ' ')[2:])
         WHEN trim(disease, ' ') <> '' THEN 'Other' END AS disease,
    coalesce(listed_region, 'South England & Wales') AS region
FROM records LEFT JOIN listed_regions ON lower(trim(city, ' ')) = lower(listed_city)
WHERE patient_id IS NOT NULL AND folded_name <> ''
