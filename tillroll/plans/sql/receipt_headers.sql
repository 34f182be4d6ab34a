SELECT * FROM $order_headers SEMI JOIN $eligible_orders USING (orders_id)
