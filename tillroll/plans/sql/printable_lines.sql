SELECT * FROM $printable_items SEMI JOIN $eligible_orders USING (orders_id)
