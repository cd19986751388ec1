WITH key_bytes AS (
    SELECT place, greatest(unicode(substr('example-key', place, 1)), 0) AS byte FROM range(1, 65) places (place)
),
pads AS (
    SELECT string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place) AS inner_pad,
        string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place) AS outer_pad
    FROM key_bytes
)
SELECT record_id,
    sha256(unhex((SELECT outer_pad FROM pads)
        || sha256(unhex((SELECT inner_pad FROM pads)) || encode(patient_id::VARCHAR)))) AS pseudonym,
    patient_name, city, post_code, disease, region
FROM masked_records
