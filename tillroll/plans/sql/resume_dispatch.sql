SELECT orders_id, 1::BIGINT AS n_receipts, total, step, 18 AS orders_status, step + 1 AS n_sent_rows
FROM $reprint_steps JOIN $priced_orders USING (orders_id)
