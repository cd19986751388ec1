SELECT record_id, city, region FROM records
