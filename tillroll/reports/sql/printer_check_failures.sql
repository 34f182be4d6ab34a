WITH headers AS $receipt_headers, checks AS (
    SELECT orders_id, 'items' AS check_name, h.total AS expected,
        coalesce(sum(l.total), 0)::DECIMAL(18, 2) AS actual
    FROM headers h LEFT JOIN $receipt_lines l USING (orders_id)
    GROUP BY ALL
    UNION ALL
    SELECT orders_id, 'tender', (total - coalesce(discountvalue, 0))::DECIMAL(18, 2),
        coalesce(card, cash)
    FROM headers
)
SELECT *, (actual - expected)::DECIMAL(18, 2) AS gap FROM checks WHERE actual <> expected
