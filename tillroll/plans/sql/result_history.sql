SELECT payload_id, pos, orders_id, new_status AS orders_status_id,
    TIMESTAMP '2024-02-01 00:00:00' AS date_added, 0 AS customer_notified, comment AS comments
FROM $classify_results
