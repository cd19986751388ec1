SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS n_messages, count(reason) AS n_rejected, count(reason) / count(*) AS reject_share
FROM (SELECT sent_at, reason, unnest([0, 15, 30, 45]) AS minutes_back FROM messages)
GROUP BY window_start
HAVING n_messages >= 10 AND 5 * n_rejected > n_messages
