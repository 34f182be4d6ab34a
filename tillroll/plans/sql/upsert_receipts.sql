WITH printed AS (
    SELECT *, TIMESTAMP '2024-02-01 00:00:00' AS now,
        try_strptime(date, '%Y-%m-%d %H:%M:%S') AS reported
    FROM $printed_receipts
)
SELECT * FROM shop_receipts ANTI JOIN printed USING (orders_id)
UNION ALL
SELECT p.orders_id, if(r.orders_id IS NULL, 1, receipts_language_id), nodoc,
    CASE WHEN date IN ('', '0') THEN now
        WHEN strftime(reported, '%Y-%m-%d %H:%M:%S') = date AND year(reported) > 0
            THEN reported END,
    if(r.orders_id IS NULL, now, receipts_date_generated), now,
    if(r.orders_id IS NULL, payment_method, receipts_payment_type), 'Paragon fiskalny nr ' || nodoc
FROM printed p LEFT JOIN shop_receipts r ON r.orders_id = p.orders_id
