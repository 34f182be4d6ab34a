WITH placed AS (
    SELECT coalesce(errorcode, 0) <> 0 AS failed,
        time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM printer_results
    WHERE errorcode <> 0 OR status = 2
)
SELECT window_start, count(*) FILTER (failed) AS n_errors,
    count(*) FILTER (NOT failed) AS n_printed, n_errors / count(*) AS error_rate
FROM placed
GROUP BY window_start
