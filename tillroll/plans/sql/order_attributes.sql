WITH texts AS (
    SELECT orders_id AS id, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM (
        SELECT * REPLACE (strftime(date_purchased, '%Y-%m-%d %H:%M:%S') AS date_purchased)
        FROM $requested_orders)
)
SELECT id AS orders_id, name, value
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE value)
