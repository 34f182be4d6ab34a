SELECT orders_id, due::DECIMAL(15, 4) AS order_total, shipping::DECIMAL(15, 4) AS shipping_total,
    coalesce(discount_amount, 0)::DECIMAL(15, 4) AS discount_amount, n_lines, line_sum, items_total
FROM $priced_orders SEMI JOIN shop_orders USING (orders_id)
