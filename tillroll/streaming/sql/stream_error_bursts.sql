WITH marked AS (
    SELECT *, received_at > INTERVAL 30 MINUTE
        + lag(received_at) OVER (PARTITION BY errorcode ORDER BY received_at) AS opens
    FROM printer_results
    WHERE errorcode <> 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY errorcode ORDER BY received_at) AS burst
    FROM marked
)
SELECT errorcode, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS n_errors, count(DISTINCT orders_id) AS n_orders
FROM numbered
GROUP BY errorcode, burst
