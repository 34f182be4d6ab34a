SELECT orders_id, n_sent AS n_entries
FROM $sent_counts
WHERE orders_id IS NOT NULL
QUALIFY n_sent >= 0.002 * sum(n_sent) OVER ()
