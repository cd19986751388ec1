SELECT record_id, short_code AS post_code FROM records
