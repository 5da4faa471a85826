SELECT p.market_id, p.date_time, p.price_actual, d1.price_actual AS price_1d_ago,
       d7.price_actual AS price_7d_ago, d30.price_actual AS price_30d_ago
FROM price_history AS p
LEFT JOIN price_history AS d1 ON d1.market_id = p.market_id AND d1.date_time = p.date_time - INTERVAL 1 DAY
LEFT JOIN price_history AS d7 ON d7.market_id = p.market_id AND d7.date_time = p.date_time - INTERVAL 7 DAY
LEFT JOIN price_history AS d30 ON d30.market_id = p.market_id AND d30.date_time = p.date_time - INTERVAL 30 DAY
WHERE p.date_time IS NOT NULL
