SELECT orders_id, split_part(receipts_nr, '/', 1) AS series,
    try_cast(split_part(receipts_nr, '/', 2) AS BIGINT) AS counter, receipts_date_sell AS sold_at
FROM shop_receipts
WHERE regexp_full_match(receipts_nr, '[^/]+/[0-9]{1,18}')
