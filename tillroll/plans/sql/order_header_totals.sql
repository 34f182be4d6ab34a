WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY orders_id, class) AS n
    FROM shop_totals
    QUALIFY row_number() OVER (
        PARTITION BY orders_id, class
        ORDER BY sort_order NULLS FIRST, value NULLS FIRST, title NULLS FIRST) = 1
)
SELECT o.orders_id, t.value AS order_total, s.value AS shipping_total, s.title AS shipping_title,
    coalesce(t.n, 0) AS n_total_rows, coalesce(s.n, 0) AS n_shipping_rows
FROM shop_orders o
LEFT JOIN firsts t ON t.orders_id = o.orders_id AND t.class = 'ot_total'
LEFT JOIN firsts s ON s.orders_id = o.orders_id AND s.class = 'ot_shipping'
