-- The receipt amounts of every order in the snapshot, the change feed or the register.
WITH ids AS (
    SELECT orders_id FROM shop_orders
    UNION SELECT orders_id FROM order_changes
    UNION SELECT orders_id FROM shop_receipts
), firsts AS (
    SELECT * FROM shop_totals
    QUALIFY row_number() OVER (
        PARTITION BY orders_id, class
        ORDER BY sort_order NULLS FIRST, value NULLS FIRST, title NULLS FIRST) = 1
), inputs AS (
    SELECT ids.orders_id, coalesce(l.n_lines, 0) AS n_lines, coalesce(l.line_sum, 0) AS line_sum,
        coalesce(t.value, 0) AS due, coalesce(s.value, 0) AS shipping, s.title AS shipping_title,
        d.discountname, d.discount_amount
    FROM ids
    LEFT JOIN $line_sums l ON l.orders_id = ids.orders_id
    LEFT JOIN $first_discount d ON d.orders_id = ids.orders_id
    LEFT JOIN firsts t ON t.orders_id = ids.orders_id AND t.class = 'ot_total'
    LEFT JOIN firsts s ON s.orders_id = ids.orders_id AND s.class = 'ot_shipping'
)
SELECT *,
    round(line_sum::DECIMAL(28, 4) + shipping, 2)::DECIMAL(18, 2) AS items_total,
    round(due - items_total::DECIMAL(28, 4), 2)::DECIMAL(18, 2) AS diff,
    coalesce(discount_amount, 0) <> 0 AS discounted,
    if(n_lines > 0 AND NOT discounted AND abs(diff) <= 0.05, diff, 0)::DECIMAL(18, 2) AS adjustment,
    if(adjustment <> 0, round(due, 2), items_total)::DECIMAL(18, 2) AS total,
    if(discounted, round(due, 2), total)::DECIMAL(18, 2) AS tender
FROM inputs
