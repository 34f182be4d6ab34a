SELECT class AS discount_class, coalesce(title, '') AS discountname, count(*) AS n_rows,
    count(DISTINCT orders_id) AS n_orders, sum(amount)::DECIMAL(28, 4) AS granted,
    sum(if(place > 1, amount, 0))::DECIMAL(28, 4) AS not_shown
FROM $ranked_discounts SEMI JOIN shop_orders USING (orders_id)
GROUP BY ALL
