-- The items of every order's receipt.
WITH priced AS (SELECT * FROM $priced_orders SEMI JOIN shop_orders USING (orders_id))
SELECT p.orders_id,
    (row_number() OVER (PARTITION BY p.orders_id ORDER BY orders_products_id))::INT AS line_no,
    false AS is_shipping, coalesce(products_name, '') AS name,
    coalesce(g.price, 0)::DECIMAL(18, 2) AS price,
    coalesce(products_quantity, 0)::DECIMAL(15, 4) AS quantity,
    trunc(coalesce(products_tax, 0))::INT::VARCHAR AS vatrate,
    (coalesce(item_total, 0) + if(line_no = n_lines, adjustment, 0))::DECIMAL(18, 2) AS total
FROM shop_products p
JOIN $gross_lines g USING (orders_products_id)
JOIN priced ON priced.orders_id = p.orders_id
UNION ALL
SELECT orders_id, (n_lines + 1)::INT, true, coalesce(shipping_title, 'Przesyłka'),
    round(shipping, 2), 1, '23', round(shipping, 2)
FROM priced
WHERE shipping > 0
