SELECT min(orders_products_id) AS first_line_id, orders_id, products_id, count(*) - 1 AS n_copies,
    coalesce(sum(item_total) - min(item_total), 0)::DECIMAL(28, 2) AS surplus_gross
FROM shop_products JOIN $gross_lines USING (orders_products_id, orders_id)
WHERE products_id IS NOT NULL
GROUP BY orders_id, products_id, products_price, products_quantity, products_tax, final_price
HAVING n_copies > 0
