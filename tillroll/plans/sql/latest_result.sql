SELECT orders_id, payload_id, pos, new_status
FROM $classify_results
QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY payload_id DESC, pos DESC) = 1
