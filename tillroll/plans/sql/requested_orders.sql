SELECT * FROM shop_orders
WHERE orders_id IN (SELECT orders_id FROM $resolve_requests WHERE outcome = 'ok')
