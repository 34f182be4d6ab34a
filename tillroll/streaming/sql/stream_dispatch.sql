WITH changes AS (
    SELECT DISTINCT *, (orders_status = 17 AND invoice_dokument = 0) IS TRUE AS eligible
    FROM order_changes
), causes AS (
    SELECT * FROM changes
    QUALIFY eligible
        AND NOT lag(eligible, 1, false) OVER (PARTITION BY orders_id ORDER BY change_id)
)
SELECT change_id, orders_id,
    coalesce(n_sent, 0) + row_number() OVER (PARTITION BY orders_id ORDER BY change_id) - 1 AS step,
    total,
    if(payment_method IN ('przelewy24', 'payu', 'tpay', 'stripe', 'card', 'blik'), tender, NULL)
        AS card,
    if(card IS NULL, tender, NULL) AS cash,
    if(customers_nip IN ('', '0'), NULL, customers_nip) AS nip
FROM causes JOIN $priced_orders USING (orders_id) LEFT JOIN $sent_counts USING (orders_id)
