WITH entries AS (
    SELECT *, count(*) AS n FROM $log_entries GROUP BY ALL
), marked AS (
    SELECT *, status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY orders_id ORDER BY date_added, status) AS opens
    FROM entries
), numbered AS (
    SELECT *,
        (sum(opens::INT) OVER (PARTITION BY orders_id ORDER BY date_added, status))::BIGINT AS seq
    FROM marked
)
SELECT orders_id, seq, status AS orders_status, min(date_added) AS valid_from,
    lead(min(date_added)) OVER (PARTITION BY orders_id ORDER BY seq) AS valid_to,
    sum(n)::BIGINT AS n_entries
FROM numbered
GROUP BY orders_id, seq, status
