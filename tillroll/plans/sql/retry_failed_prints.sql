WITH latest AS (
    SELECT * FROM printer_results
    WHERE errorcode <> 0 OR status = 2
    QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY payload_id DESC, pos DESC) = 1
)
SELECT orders_id, errorcode, coalesce(n_sent, 0) AS step, total, card, cash
FROM shop_orders
JOIN latest USING (orders_id)
JOIN $order_headers USING (orders_id)
LEFT JOIN $sent_counts USING (orders_id)
WHERE orders_status = 18 AND invoice_dokument = 0 AND errorcode <> 0 AND coalesce(status, 0) <> 2
