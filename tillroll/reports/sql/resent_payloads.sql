SELECT payload_id, first(payload_id) OVER copies AS first_payload_id,
    row_number() OVER copies - 1 AS copy_no,
    date_sub('second', first(received_at) OVER copies, received_at) AS delay_seconds
FROM printer_payloads
WHERE body NOT IN ('', '0')
WINDOW copies AS (PARTITION BY body ORDER BY payload_id)
QUALIFY copy_no > 0
