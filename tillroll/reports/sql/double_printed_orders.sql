SELECT orders_id, count(DISTINCT nodoc) AS n_numbers, count(*) AS n_reports,
    first(nodoc ORDER BY payload_id, pos) AS first_nr,
    last(nodoc ORDER BY payload_id, pos) AS last_nr
FROM printer_results
WHERE status = 2 AND orders_id IS NOT NULL AND nodoc <> ''
GROUP BY orders_id
HAVING n_numbers > 1
