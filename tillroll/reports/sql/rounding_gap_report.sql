SELECT coalesce(strftime(date_purchased, '%Y-%m'), 'unknown') AS order_month,
    CASE WHEN n_lines = 0 THEN 'no_products' WHEN discounted THEN 'discounted'
        WHEN diff = 0 THEN 'exact' WHEN abs(diff) <= 0.05 THEN 'corrected'
        ELSE 'ignored' END AS kind,
    count(*) AS n_orders, sum(diff)::DECIMAL(28, 2) AS diff_sum, max(abs(diff)) AS max_abs_diff
FROM $reconcile_totals JOIN shop_orders USING (orders_id)
GROUP BY ALL
