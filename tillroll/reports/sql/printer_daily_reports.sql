WITH numbered AS (FROM $numbered_receipts), days AS (
    SELECT series, sold_at::DATE AS sale_day, count(*) AS n_receipts, min(counter) AS first_counter,
        max(counter) AS last_counter, count(DISTINCT counter) AS n_own,
        sum(total)::DECIMAL(28, 2) AS gross, sum(tender)::DECIMAL(28, 2) AS taken
    FROM numbered JOIN $priced_orders USING (orders_id)
    WHERE sold_at IS NOT NULL
    GROUP BY series, sale_day
)
SELECT series, sale_day, n_receipts, first_counter, last_counter,
    last_counter - first_counter + 1 - n_entered AS n_unregistered,
    n_entered - n_own AS n_misdated, gross, taken
FROM days, LATERAL (
    SELECT count(DISTINCT counter) AS n_entered FROM numbered
    WHERE numbered.series = days.series AND counter BETWEEN first_counter AND last_counter
)
