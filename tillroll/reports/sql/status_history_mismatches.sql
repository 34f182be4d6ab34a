WITH latest AS (
    SELECT * FROM $log_entries
    QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY date_added DESC, status DESC) = 1
)
SELECT orders_id, if(status IS NULL, 'no_history', 'differs') AS finding, orders_status,
    status AS logged_status, date_added AS logged_at
FROM shop_orders LEFT JOIN latest USING (orders_id)
WHERE (orders_status = status) IS NOT TRUE
