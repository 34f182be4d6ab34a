WITH entries AS $log_entries, ready AS (
    SELECT orders_id, min(date_added) AS ready_at FROM entries WHERE status = 17 GROUP BY ALL
), sent AS (
    SELECT orders_id, min(date_added) AS sent_at
    FROM entries JOIN ready USING (orders_id)
    WHERE status = 18 AND date_added >= ready_at
    GROUP BY ALL
), later AS (
    SELECT orders_id, sent_at, bool_or(status = 19 AND date_added >= sent_at) AS printed,
        bool_or(status = 17 AND date_added > sent_at) AS retried
    FROM entries JOIN sent USING (orders_id)
    GROUP BY orders_id, sent_at
)
SELECT date_trunc('week', date_purchased)::DATE AS week_start, count(*) AS n_orders,
    count(ready_at) AS n_ready, count(sent_at) AS n_sent, count(*) FILTER (printed) AS n_printed,
    count(*) FILTER (retried) AS n_retried
FROM shop_orders LEFT JOIN ready USING (orders_id) LEFT JOIN later USING (orders_id)
WHERE invoice_dokument = 0 AND date_purchased IS NOT NULL
GROUP BY ALL
