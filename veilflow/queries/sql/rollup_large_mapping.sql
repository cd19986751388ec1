SELECT record_id, city, coalesce(label, 'Unassigned') AS region, label IS NOT NULL AS is_listed
FROM patient_records
LEFT JOIN (SELECT list_member, arg_min(list_label, entry_id) AS label FROM region_lists GROUP BY 1)
    ON city = list_member
