SELECT payment_method,
    if(payment_method IN ('przelewy24', 'payu', 'tpay', 'stripe', 'card', 'blik'), 'card', 'cash')
        AS tender_type,
    tender_type = 'cash' AND translate(trim(coalesce(payment_method, ''), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        IN ('przelewy24', 'payu', 'tpay', 'stripe', 'card', 'blik') AS near_miss,
    count(*) AS n_orders, coalesce(sum(order_total), 0)::DECIMAL(28, 4) AS amount,
    count(*) / (SELECT count(*) FROM shop_orders WHERE invoice_dokument = 0) AS order_share
FROM shop_orders JOIN $order_header_totals USING (orders_id)
WHERE invoice_dokument = 0
GROUP BY payment_method
