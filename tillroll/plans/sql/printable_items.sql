SELECT orders_id, line_no,
    left(i.name, list_max(list_filter(range(41), lambda n: strlen(left(i.name, n)) <= 40))) AS name,
    strlen(i.name) > 40 AS truncated, i.price::VARCHAR AS price,
    if(i.quantity = trunc(i.quantity), i.quantity::BIGINT::VARCHAR,
        round(i.quantity, 3)::DECIMAL(18, 3)::VARCHAR) AS quantity,
    vatrate, i.total::VARCHAR AS total
FROM $order_items i
