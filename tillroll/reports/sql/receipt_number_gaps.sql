SELECT series, counter + 1 AS gap_from,
    lead(counter) OVER (PARTITION BY series ORDER BY counter) - 1 AS gap_to,
    gap_to - counter AS n_missing
FROM (SELECT DISTINCT series, counter FROM $numbered_receipts)
QUALIFY n_missing > 0
