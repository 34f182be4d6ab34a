WITH entries AS $log_entries, sent AS (
    SELECT orders_id, min(date_added) AS sent_at FROM entries WHERE status = 18 GROUP BY orders_id
)
SELECT orders_id, sent_at,
    min(date_added) FILTER (status = 19 AND date_added >= sent_at) AS printed_at
FROM sent JOIN entries USING (orders_id)
GROUP BY ALL
