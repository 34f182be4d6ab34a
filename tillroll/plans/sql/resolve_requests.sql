WITH typed AS (
    SELECT request_id, regexp_extract(
        order_id, '^[ \t\n\r\v\f]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS number
    FROM preview_requests
), named AS (
    SELECT request_id, coalesce(
        if(regexp_full_match(number, '[+-]?\d+'), try_cast(number AS BIGINT),
            try_cast(trunc(try_cast(number AS DOUBLE)) AS BIGINT)), 0) AS orders_id
    FROM typed
)
SELECT request_id, n.orders_id,
    CASE WHEN n.orders_id = 0 THEN 'missing_id' WHEN o.orders_id IS NULL THEN 'not_found'
        ELSE 'ok' END AS outcome
FROM named n LEFT JOIN shop_orders o ON o.orders_id = n.orders_id
