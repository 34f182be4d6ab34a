SELECT orders_products_id, p.orders_id, coalesce(g.price, 0)::DECIMAL(18, 2) AS price,
    coalesce(g.item_total, 0)::DECIMAL(18, 2) AS item_total,
    round(coalesce(g.price::DECIMAL(23, 2) * products_quantity, 0), 2)::DECIMAL(28, 2) AS expected,
    CASE WHEN products_price IS NULL OR final_price IS NULL OR products_tax IS NULL
            OR products_quantity IS NULL THEN 'missing_value'
        WHEN abs(final_price - products_price::DECIMAL(21, 4) * products_quantity) <= 0.0001
            THEN 'rounding'
        WHEN final_price = products_price THEN 'unit_only'
        ELSE 'other' END AS cause
FROM shop_products p JOIN $gross_lines g USING (orders_products_id)
WHERE expected <> coalesce(g.item_total, 0)
