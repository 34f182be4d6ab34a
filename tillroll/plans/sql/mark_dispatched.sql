SELECT * REPLACE (
    if(orders_status = 17 AND invoice_dokument = 0, 18, orders_status) AS orders_status)
FROM shop_orders
