-- The header of every order's receipt, as on a first attempt.
SELECT orders_id, 0::BIGINT AS step, total,
    if(payment_method IN ('przelewy24', 'payu', 'tpay', 'stripe', 'card', 'blik'), tender, NULL)
        AS card,
    if(card IS NULL, tender, NULL) AS cash,
    if(customers_nip IN ('', '0'), NULL, customers_nip) AS nip,
    if(discountname IS NOT NULL, 1, NULL) AS discounttype, discountname,
    round(discount_amount, 2)::DECIMAL(18, 2) AS discountvalue
FROM shop_orders JOIN $priced_orders USING (orders_id)
