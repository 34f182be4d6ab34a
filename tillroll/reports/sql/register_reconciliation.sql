SELECT coalesce(o.orders_id, r.orders_id) AS orders_id,
    CASE WHEN o.orders_id IS NULL THEN 'unknown_order'
        WHEN r.orders_id IS NULL THEN if(orders_status = 19, 'not_registered', NULL)
        WHEN invoice_dokument <> 0 THEN 'invoice_order'
        WHEN orders_status IS DISTINCT FROM 19 THEN 'not_marked_printed'
        WHEN coalesce(receipts_nr, '') = '' THEN 'no_number' END AS finding,
    orders_status, receipts_nr
FROM shop_orders o FULL JOIN shop_receipts r ON r.orders_id = o.orders_id
WHERE finding IS NOT NULL
