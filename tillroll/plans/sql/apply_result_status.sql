SELECT orders_id, o.orders_status AS status_before,
    coalesce(new_status, o.orders_status) AS orders_status, payload_id, pos
FROM shop_orders o LEFT JOIN $latest_result USING (orders_id)
