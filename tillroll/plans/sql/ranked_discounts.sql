SELECT *, row_number() OVER (
    PARTITION BY orders_id
    ORDER BY sort_order NULLS FIRST, class, value NULLS FIRST, title NULLS FIRST) AS place
FROM $discount_rows
