SELECT coalesce(strftime(date_purchased, '%Y-%m'), 'unknown') AS order_month,
    if(r.orders_id IS NULL, 'unrecorded',
        coalesce(strftime(receipts_date_sell, '%Y-%m'), 'unknown')) AS sale_month,
    count(*) AS n_orders, coalesce(sum(order_total), 0)::DECIMAL(28, 4) AS amount,
    max(receipts_date_sell::DATE - date_purchased::DATE)::INT AS max_delay_days
FROM shop_orders o
JOIN $order_header_totals USING (orders_id)
LEFT JOIN shop_receipts r ON r.orders_id = o.orders_id
WHERE invoice_dokument = 0 AND (r.orders_id IS NOT NULL OR orders_status IN (17, 18, 19))
GROUP BY ALL
