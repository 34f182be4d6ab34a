SELECT * FROM shop_history
UNION ALL
SELECT orders_id, 18, TIMESTAMP '2024-02-01 00:00:00', 0, 'Wysłano do drukarki fiskalnej'
FROM $eligible_orders
