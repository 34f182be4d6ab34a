SELECT 'shop_orders' AS table_name, count(*) AS n_rows, count(DISTINCT orders_id) AS n_orders,
    count(*) - count(orders_id) AS n_unkeyed, NULL::DECIMAL(28, 4) AS amount_sum
FROM shop_orders
UNION ALL
SELECT 'shop_products', count(*), count(DISTINCT orders_id), count(*) - count(orders_id),
    coalesce(sum(final_price), 0)::DECIMAL(28, 4)
FROM shop_products
UNION ALL
SELECT 'shop_totals', count(*), count(DISTINCT orders_id), count(*) - count(orders_id),
    coalesce(sum(value), 0)::DECIMAL(28, 4)
FROM shop_totals
UNION ALL
SELECT 'shop_history', count(*), count(DISTINCT orders_id), count(*) - count(orders_id), NULL
FROM shop_history
UNION ALL
SELECT 'shop_receipts', count(*), count(DISTINCT orders_id), count(*) - count(orders_id), NULL
FROM shop_receipts
