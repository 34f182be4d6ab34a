SELECT orders_id, orders_status_id AS status, date_added
FROM shop_history
WHERE orders_id IS NOT NULL AND orders_status_id IS NOT NULL AND date_added IS NOT NULL
