SELECT orders_id, payment_method, card, cash FROM shop_orders JOIN $order_headers USING (orders_id)
