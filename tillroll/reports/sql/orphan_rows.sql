WITH children AS (
    SELECT 'shop_products' AS table_name, orders_id FROM shop_products
    UNION ALL SELECT 'shop_totals', orders_id FROM shop_totals
    UNION ALL SELECT 'shop_history', orders_id FROM shop_history
    UNION ALL SELECT 'shop_receipts', orders_id FROM shop_receipts
    UNION ALL SELECT 'printer_results', orders_id FROM printer_results
)
SELECT table_name, orders_id, count(*) AS n_rows
FROM children ANTI JOIN shop_orders USING (orders_id)
GROUP BY ALL
