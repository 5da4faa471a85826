SELECT market_id, date_time::DATE AS day, count(price_actual) AS n_prices, avg(price_actual) AS avg_price,
       min(price_actual) AS low, max(price_actual) AS high,
       first(price_actual ORDER BY date_time) AS op, last(price_actual ORDER BY date_time) AS cp,
       bool_or(hour(date_time) = 0) AND bool_or(hour(date_time) = 23) AS is_complete
FROM price_history
WHERE date_time IS NOT NULL
GROUP BY ALL
