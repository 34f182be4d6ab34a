SELECT * FROM $order_items SEMI JOIN $eligible_orders USING (orders_id)
