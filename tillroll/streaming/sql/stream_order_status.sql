SELECT orders_id, new_status AS orders_status, errorcode, payload_id, pos,
    count(*) FILTER (errorcode <> 0) OVER (PARTITION BY orders_id) AS n_errors
FROM $classify_results
QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY payload_id DESC, pos DESC) = 1
