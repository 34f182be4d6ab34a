SELECT * FROM $first_prints
WHERE sent_at + INTERVAL 1 HOUR < (SELECT max(date_added) FROM $log_entries)
    AND (printed_at IS NULL OR printed_at > sent_at + INTERVAL 1 HOUR)
