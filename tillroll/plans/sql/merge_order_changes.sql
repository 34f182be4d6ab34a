WITH latest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY change_id DESC) = 1
)
SELECT c.orders_id, c.orders_status, c.invoice_dokument, c.customers_nip, c.payment_method,
    change_id,
    CASE WHEN o.orders_id IS NULL THEN 'inserted'
        WHEN o.orders_status IS DISTINCT FROM c.orders_status
            OR o.invoice_dokument IS DISTINCT FROM c.invoice_dokument
            OR o.customers_nip IS DISTINCT FROM c.customers_nip
            OR o.payment_method IS DISTINCT FROM c.payment_method THEN 'updated'
        ELSE 'unchanged' END AS action
FROM latest c LEFT JOIN shop_orders o ON o.orders_id = c.orders_id
UNION ALL
SELECT orders_id, orders_status, invoice_dokument, customers_nip, payment_method, NULL, 'unchanged'
FROM shop_orders ANTI JOIN latest USING (orders_id)
