WITH sums AS (
    SELECT orders_id,
        coalesce(sum(value) FILTER (class = 'ot_subtotal'), 0)::DECIMAL(28, 4) AS subtotal,
        coalesce(sum(value) FILTER (class = 'ot_shipping'), 0)::DECIMAL(28, 4) AS shipping,
        coalesce(sum(value) FILTER (class = 'ot_payment'), 0)::DECIMAL(28, 4) AS fees,
        coalesce(sum(abs(value)) FILTER (
            class IN ('ot_coupon', 'ot_discount', 'ot_discount_coupon')), 0
        )::DECIMAL(28, 4) AS discounts,
        coalesce(sum(value) FILTER (class = 'ot_total'), 0)::DECIMAL(28, 4) AS charged,
        count(*) FILTER (coalesce(class, '') NOT IN ('ot_subtotal', 'ot_shipping', 'ot_payment',
            'ot_coupon', 'ot_discount', 'ot_discount_coupon', 'ot_tax', 'ot_total')) AS n_unknown
    FROM shop_totals
    WHERE orders_id IS NOT NULL
    GROUP BY orders_id
)
SELECT *, (charged - subtotal - shipping - fees + discounts)::DECIMAL(28, 4) AS gap,
    abs(gap) <= 0.05 AS balanced
FROM sums
