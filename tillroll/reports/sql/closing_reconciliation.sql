WITH closings AS (
    SELECT upper(trim(series, ' ')) AS series, closed_at::DATE AS sale_day, closing_id,
        first_counter, last_counter, n_receipts, gross
    FROM printer_closings
    WHERE trim(series, ' ') != '' AND closed_at IS NOT NULL
), latest AS (
    FROM closings QUALIFY closing_id = max(closing_id) OVER (PARTITION BY series, sale_day)
), registered AS (
    SELECT upper(trim(series, ' ')) AS series, sale_day, sum(n_receipts)::BIGINT AS n_receipts,
        min(first_counter) AS first_counter, max(last_counter) AS last_counter, sum(gross) AS gross
    FROM $printer_daily_reports
    GROUP BY ALL
)
SELECT series, sale_day, closing_id,
    CASE WHEN closing_id IS NULL THEN 'no_closing'
        WHEN c.n_receipts IS DISTINCT FROM coalesce(r.n_receipts, 0) THEN 'count_differs'
        WHEN c.first_counter IS DISTINCT FROM r.first_counter
            OR c.last_counter IS DISTINCT FROM r.last_counter THEN 'counters_differ'
        WHEN c.gross IS DISTINCT FROM coalesce(r.gross, 0) THEN 'gross_differs'
        ELSE 'agrees' END AS finding,
    c.n_receipts AS n_printed, coalesce(r.n_receipts, 0) AS n_registered,
    (c.gross - coalesce(r.gross, 0))::DECIMAL(28, 4) AS gross_gap
FROM latest c FULL JOIN registered r USING (series, sale_day)
