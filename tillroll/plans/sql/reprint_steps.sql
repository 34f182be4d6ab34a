SELECT orders_id, coalesce(n_sent, 0) AS step
FROM $eligible_orders LEFT JOIN $sent_counts USING (orders_id)
