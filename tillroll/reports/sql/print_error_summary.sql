WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY payload_id, pos) AS arrival FROM printer_results
), errors AS (
    SELECT *, regexp_replace(trim(coalesce(errorstr, ''), ' '), '[0-9]+', '#', 'g') AS pattern,
        max(arrival) OVER (PARTITION BY errorcode, pattern, orders_id) AS last_error
    FROM numbered
    WHERE errorcode <> 0
), successes AS (
    SELECT orders_id, max(arrival) AS last_success
    FROM numbered
    WHERE status = 2 AND coalesce(errorcode, 0) = 0
    GROUP BY orders_id
)
SELECT errorcode, pattern, count(*) AS n_errors, count(DISTINCT orders_id) AS n_orders,
    count(DISTINCT orders_id) FILTER (last_success > last_error) AS n_recovered,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM errors LEFT JOIN successes USING (orders_id)
GROUP BY ALL
