WITH changes AS (
    SELECT DISTINCT *, nullif(nullif(customers_nip, ''), '0') AS tax_id,
        coalesce(payment_method IN ('przelewy24', 'payu', 'tpay', 'stripe', 'card', 'blik'), false)
            AS by_card
    FROM order_changes JOIN shop_receipts USING (orders_id)
), pairs AS (
    SELECT orders_id, a.receipts_nr, a, b
    FROM (FROM changes WHERE changed_at <= receipts_date_generated
        QUALIFY change_id = max(change_id) OVER (PARTITION BY orders_id)) a
    JOIN (FROM changes QUALIFY change_id = max(change_id) OVER (PARTITION BY orders_id)) b
    USING (orders_id)
)
SELECT orders_id, 'cancelled' AS reason, receipts_nr, a.orders_status::VARCHAR AS old_value,
    b.orders_status::VARCHAR AS new_value, b.change_id
FROM pairs WHERE b.orders_status = 5 AND a.orders_status IS DISTINCT FROM 5
UNION ALL
SELECT orders_id, 'invoice', receipts_nr, '0', b.invoice_dokument::VARCHAR, b.change_id
FROM pairs WHERE a.invoice_dokument = 0 AND b.invoice_dokument != 0
UNION ALL
SELECT orders_id, 'tax_id', receipts_nr, a.customers_nip, b.customers_nip, b.change_id
FROM pairs WHERE a.tax_id IS DISTINCT FROM b.tax_id
UNION ALL
SELECT orders_id, 'tender', receipts_nr, a.payment_method, b.payment_method, b.change_id
FROM pairs WHERE a.by_card != b.by_card
