WITH rates AS (
    SELECT orders_id, vatrate, (discountvalue * 100)::HUGEINT AS discount_cents,
        (sum(l.total) * 100)::HUGEINT AS cents
    FROM $receipt_headers JOIN $receipt_lines l USING (orders_id)
    WHERE discountvalue > 0
    GROUP BY orders_id, vatrate, discountvalue
    HAVING cents > 0
), floors AS (
    SELECT *, discount_cents * cents // sum(cents) OVER receipt AS low,
        discount_cents * cents % sum(cents) OVER receipt AS remainder
    FROM rates
    WINDOW receipt AS (PARTITION BY orders_id)
), shares AS (
    SELECT *, low + (
        row_number() OVER (PARTITION BY orders_id ORDER BY remainder DESC, vatrate::INT DESC)
        <= discount_cents - sum(low) OVER (PARTITION BY orders_id))::INT AS share
    FROM floors
)
SELECT orders_id, vatrate, (cents::BIGINT * 0.01)::DECIMAL(18, 2) AS gross,
    (share::BIGINT * 0.01)::DECIMAL(18, 2) AS discount_share,
    (gross - discount_share)::DECIMAL(18, 2) AS gross_after
FROM shares
