WITH days AS (
    SELECT products_id, date_purchased::DATE AS change_day, products_tax, count(*) AS n_lines
    FROM shop_products JOIN shop_orders USING (orders_id)
    WHERE products_id IS NOT NULL AND products_tax IS NOT NULL AND date_purchased IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT * FROM days
    QUALIFY row_number() OVER (
        PARTITION BY products_id, change_day ORDER BY n_lines DESC, products_tax DESC) = 1
)
SELECT products_id, change_day,
    lag(products_tax) OVER (PARTITION BY products_id ORDER BY change_day) AS old_rate,
    products_tax AS new_rate, n_lines
FROM usual
QUALIFY old_rate <> new_rate
