WITH answers AS (
    SELECT orders_id, orders_status, step, h.total, card, cash, nip, h.discountname, discountvalue,
        n_lines + (shipping > 0)::INT AS n_items
    FROM $requested_orders
    JOIN $order_headers h USING (orders_id)
    JOIN $priced_orders USING (orders_id)
)
SELECT * FROM $resolve_requests LEFT JOIN answers USING (orders_id)
