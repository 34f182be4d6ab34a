SELECT orders_products_id, orders_id,
    round(products_price::DECIMAL(25, 4) * (1 + products_tax * 0.01), 2)::DECIMAL(18, 2) AS price,
    round(final_price::DECIMAL(25, 4) * (1 + products_tax * 0.01), 2)::DECIMAL(18, 2) AS item_total
FROM shop_products
