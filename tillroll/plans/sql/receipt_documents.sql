WITH nested AS (
    SELECT orders_id, list({
        'line_no': line_no, 'name': name, 'price': price, 'quantity': quantity,
        'vatrate': if(is_shipping, 'zw', vatrate), 'total': total} ORDER BY line_no) AS items
    FROM $receipt_lines
    GROUP BY orders_id
)
SELECT h.* REPLACE (s.step AS step), coalesce(items, []) AS items
FROM $receipt_headers h
JOIN $reprint_steps s USING (orders_id)
LEFT JOIN nested USING (orders_id)
