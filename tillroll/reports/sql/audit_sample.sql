WITH strata AS (
    SELECT orders_id, coalesce(strftime(receipts_date_sell, '%Y-%m'), 'unknown') AS sale_month,
        if(receipts_payment_type IN ('przelewy24', 'payu', 'tpay', 'stripe', 'card', 'blik'),
            'card', 'cash') AS tender_type,
        receipts_nr
    FROM shop_receipts
)
SELECT *, count(*) OVER (PARTITION BY sale_month, tender_type) AS stratum_size
FROM strata
QUALIFY ceil(stratum_size / 50) >= row_number() OVER (
    PARTITION BY sale_month, tender_type ORDER BY sha256('audit:' || orders_id))
