SELECT regexp_replace(customers_nip, '[^0-9]', '', 'g') AS tax_id,
    coalesce(strftime(receipts_date_sell, '%Y-%m'), 'unknown') AS sale_month,
    count(*) AS n_receipts, sum(coalesce(order_total, 0))::DECIMAL(28, 4) AS amount,
    max(coalesce(order_total, 0))::DECIMAL(15, 4) AS largest
FROM shop_orders JOIN shop_receipts USING (orders_id) JOIN $order_header_totals USING (orders_id)
WHERE length(tax_id) = 10
GROUP BY ALL
