SELECT orders_id, class AS discount_class, coalesce(title, '') AS discountname,
    amount AS discount_amount,
    count(*) OVER (PARTITION BY orders_id) - 1 AS n_ignored,
    (sum(amount) OVER (PARTITION BY orders_id) - amount)::DECIMAL(28, 4) AS ignored_amount
FROM $ranked_discounts
QUALIFY place = 1
