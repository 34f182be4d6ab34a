WITH sums AS (
    SELECT strftime(receipts_date_sell, '%Y-%m') AS sale_month, vatrate, count(*) AS n_items,
        sum(total)::DECIMAL(28, 2) AS gross, greatest(vatrate::INT, 0) AS rate
    FROM shop_receipts JOIN $order_items USING (orders_id)
    WHERE receipts_date_sell IS NOT NULL
    GROUP BY sale_month, vatrate
), taxed AS (
    SELECT *, 0.01 * sign(gross)
        * (((abs(gross) * 200)::HUGEINT * rate + 100 + rate) // (200 + 2 * rate))::BIGINT AS tax
    FROM sums
)
SELECT sale_month, coalesce(vatrate, 'all') AS vatrate, sum(n_items)::BIGINT AS n_items,
    sum(gross)::DECIMAL(28, 2) AS gross, sum(tax)::DECIMAL(28, 2) AS vat,
    sum(gross - tax)::DECIMAL(28, 2) AS net
FROM taxed
GROUP BY sale_month, ROLLUP (taxed.vatrate)
