SELECT orders_id, orders_products_id, coalesce(item_total, 0) AS computed_total, adjustment,
    (computed_total + adjustment)::DECIMAL(18, 2) AS total
FROM $gross_lines JOIN $reconcile_totals USING (orders_id)
WHERE adjustment <> 0
QUALIFY orders_products_id = max(orders_products_id) OVER (PARTITION BY orders_id)
