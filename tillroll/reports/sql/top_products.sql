WITH sales AS (
    SELECT strftime(receipts_date_sell, '%Y-%m') AS sale_month, products_id,
        coalesce(sum(item_total), 0)::DECIMAL(28, 2) AS gross,
        coalesce(sum(products_quantity), 0)::DECIMAL(28, 4) AS quantity,
        count(DISTINCT orders_id) AS n_receipts
    FROM shop_products
    JOIN $gross_lines USING (orders_products_id, orders_id)
    JOIN shop_receipts USING (orders_id)
    WHERE products_id IS NOT NULL AND receipts_date_sell IS NOT NULL
    GROUP BY ALL
)
SELECT sale_month,
    (row_number() OVER (PARTITION BY sale_month ORDER BY gross DESC, products_id))::INT AS place,
    products_id, gross, quantity, n_receipts
FROM sales
QUALIFY place <= 10
