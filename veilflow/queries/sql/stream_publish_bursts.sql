WITH flagged AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY msg_partition ORDER BY sent_at) + INTERVAL 10 MINUTE AS is_start
    FROM messages
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY msg_partition ORDER BY sent_at) AS burst_no FROM flagged
)
SELECT msg_partition, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS n_messages, count(*) FILTER (is_accepted) AS n_accepted
FROM numbered
GROUP BY msg_partition, burst_no
