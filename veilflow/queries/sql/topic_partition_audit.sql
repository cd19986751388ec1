WITH compared AS (
    SELECT *, msg_offset - lag(msg_offset) OVER earlier AS step,
        greatest(epoch_us(max(sent_at) OVER earlier) - epoch_us(sent_at), 0) AS late_us
    FROM topic_messages
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (step > 1) AS n_gaps,
    max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing,
    count(*) FILTER (late_us > 3600000000) AS n_late, max(late_us) // 1000 AS max_late_ms
FROM compared
GROUP BY msg_partition
