WITH latencies AS (
    SELECT sent_at::DATE AS sent_day, date_sub('second', sent_at, printed_at) AS latency
    FROM $first_prints
)
SELECT sent_day, count(*) AS n_sent, count(latency) AS n_printed,
    (list(latency ORDER BY latency NULLS LAST))[ceil(0.5 * n_printed)::BIGINT] AS p50_seconds,
    (list(latency ORDER BY latency NULLS LAST))[ceil(0.95 * n_printed)::BIGINT] AS p95_seconds,
    max(latency) AS max_seconds
FROM latencies
GROUP BY sent_day
