WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY PatientId, PatientName, City, PostCode, Disease
                           ORDER BY sent_at, message_id) AS copy_no,
        row_number() OVER (PARTITION BY PatientId, is_accepted ORDER BY sent_at, message_id) AS message_no
    FROM messages
)
SELECT sent_at::DATE AS sent_day, count(*) AS n_messages,
    count(*) FILTER (reason = 'empty') AS n_empty,
    count(*) FILTER (reason = 'unreadable') AS n_unreadable,
    count(*) FILTER (reason = 'no_id') AS n_no_id,
    count(*) FILTER (reason = 'no_name') AS n_no_name,
    count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (is_accepted AND copy_no > 1) AS n_repeats,
    count(*) FILTER (is_accepted AND message_no = 1) AS n_new_patients
FROM ranked
GROUP BY sent_day
