SELECT orders_id, count(*) AS n_sent FROM shop_history WHERE orders_status_id = 18 GROUP BY ALL
