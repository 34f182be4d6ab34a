SELECT *, abs(coalesce(value, 0))::DECIMAL(15, 4) AS amount
FROM shop_totals
WHERE orders_id IS NOT NULL AND class IN ('ot_coupon', 'ot_discount', 'ot_discount_coupon')
