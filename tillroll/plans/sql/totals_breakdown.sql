SELECT orders_id, (row_number() OVER display)::INT AS pos, class, title, value
FROM shop_totals SEMI JOIN $requested_orders USING (orders_id)
WINDOW display AS (
    PARTITION BY orders_id
    ORDER BY sort_order NULLS FIRST, class NULLS FIRST, value NULLS FIRST, title NULLS FIRST)
