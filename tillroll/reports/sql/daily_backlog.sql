WITH calendar AS (
    SELECT unnest(generate_series(min(date_added)::DATE, max(date_added)::DATE, INTERVAL 1 DAY))
        ::DATE AS backlog_day
    FROM $log_entries
)
SELECT backlog_day, count(*) FILTER (orders_status = 17) AS n_ready,
    count(*) FILTER (orders_status = 18) AS n_sent
FROM calendar JOIN $status_intervals
    ON valid_from::DATE <= backlog_day AND backlog_day < coalesce(valid_to::DATE, 'infinity')
GROUP BY backlog_day
