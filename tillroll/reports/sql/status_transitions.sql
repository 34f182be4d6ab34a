WITH moves AS (
    SELECT orders_id, status AS from_status, lead(status) OVER timeline AS to_status,
        date_sub('second', date_added, lead(date_added) OVER timeline) AS wait
    FROM (SELECT DISTINCT * FROM $log_entries)
    WINDOW timeline AS (PARTITION BY orders_id ORDER BY date_added, status)
)
SELECT from_status, to_status, count(*) AS n_moves, count(DISTINCT orders_id) AS n_orders,
    avg(wait) AS mean_seconds, max(wait) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
