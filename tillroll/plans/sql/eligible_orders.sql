SELECT * FROM shop_orders WHERE orders_status = 17 AND invoice_dokument = 0
