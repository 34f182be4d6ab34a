WITH printed AS (
    SELECT orders_id, min(received_at)::DATE AS print_day
    FROM printer_results
    WHERE status = 2
    GROUP BY orders_id
)
SELECT print_day, if(card IS NULL, 'cash', 'card') AS tender_type, count(*) AS n_receipts,
    sum(coalesce(card, cash))::DECIMAL(28, 2) AS amount
FROM printed JOIN $order_headers USING (orders_id)
GROUP BY ALL
