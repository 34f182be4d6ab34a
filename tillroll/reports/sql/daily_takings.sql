WITH days AS (
    SELECT receipts_date_sell::DATE AS sale_day, count(*) AS n_receipts,
        sum(total)::DECIMAL(28, 2) AS gross, coalesce(sum(card), 0)::DECIMAL(28, 2) AS card,
        coalesce(sum(cash), 0)::DECIMAL(28, 2) AS cash
    FROM shop_receipts JOIN $order_headers USING (orders_id)
    GROUP BY sale_day
)
SELECT *, (
    SELECT sum(e.card + e.cash) FROM days e
    WHERE e.sale_day BETWEEN date_trunc('month', d.sale_day) AND d.sale_day
)::DECIMAL(28, 2) AS month_to_date
FROM days d
