SELECT orders_id, payload_id, pos, coalesce(nodoc, '') AS nodoc, coalesce(date, '') AS date,
    payment_method
FROM printer_results JOIN shop_orders USING (orders_id)
WHERE status = 2
QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY payload_id DESC, pos DESC) = 1
