SELECT orders_id, n_lines, line_sum, items_total, diff, discounted, adjustment, total, tender
FROM $priced_orders SEMI JOIN shop_orders USING (orders_id)
