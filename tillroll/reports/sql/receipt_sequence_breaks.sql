WITH followed AS (
    SELECT *, lag({'id': orders_id, 'counter': counter, 'sold_at': sold_at}) OVER issued AS ahead,
        lag(if(sold_at IS NULL, NULL, {'id': orders_id, 'counter': counter, 'sold_at': sold_at})
            IGNORE NULLS) OVER issued AS dated_ahead
    FROM $numbered_receipts
    WINDOW issued AS (PARTITION BY series ORDER BY counter, sold_at NULLS LAST, orders_id)
), compared AS (
    SELECT *, CASE WHEN counter = ahead.counter THEN ahead ELSE dated_ahead END AS previous
    FROM followed
)
SELECT orders_id, series, counter, sold_at,
    if(counter = previous.counter, 'repeated', 'backdated') AS finding,
    previous.id AS previous_orders_id,
    date_sub('second', previous.sold_at, sold_at) AS seconds_after
FROM compared
WHERE counter = previous.counter OR sold_at < previous.sold_at
