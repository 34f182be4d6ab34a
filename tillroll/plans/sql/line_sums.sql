SELECT orders_id, count(*) AS n_lines, coalesce(sum(item_total), 0)::DECIMAL(18, 2) AS line_sum,
    max(orders_products_id) AS last_line_id
FROM $gross_lines
WHERE orders_id IS NOT NULL
GROUP BY orders_id
