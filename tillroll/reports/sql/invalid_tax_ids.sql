WITH printed AS (
    SELECT orders_id, customers_nip,
        regexp_replace(replace(replace(customers_nip, ' ', ''), '-', ''), '^[Pp][Ll]', '')
            AS cleaned
    FROM shop_orders
    WHERE invoice_dokument = 0 AND customers_nip NOT IN ('', '0')
)
SELECT *,
    CASE WHEN NOT regexp_full_match(cleaned, '[0-9]{10}') THEN 'format'
        WHEN list_sum(list_transform([6, 5, 7, 2, 3, 4, 5, 6, 7],
            lambda weight, n: weight * (ascii(cleaned[n]) - 48))) % 11 <> ascii(cleaned[10]) - 48
            THEN 'checksum' END AS reason
FROM printed
WHERE reason IS NOT NULL
