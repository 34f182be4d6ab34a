SELECT payload_id, pos, r.orders_id, max(date_added) AS sent_at,
    date_sub('second', sent_at, received_at) AS delay_seconds
FROM printer_results r
LEFT JOIN shop_history h ON h.orders_id = r.orders_id AND orders_status_id = 18
    AND date_added BETWEEN received_at - INTERVAL 24 HOUR AND received_at
WHERE status = 2 AND coalesce(errorcode, 0) = 0
GROUP BY payload_id, pos, r.orders_id, received_at
