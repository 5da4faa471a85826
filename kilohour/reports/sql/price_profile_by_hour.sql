SELECT market_id, isodow(date_time)::INTEGER AS day_of_week, hour(date_time)::INTEGER AS hour_of_day,
       count(*) AS n_prices, avg(price_actual) AS avg_price, min(price_actual) AS low,
       max(price_actual) AS high, stddev_samp(price_actual) AS volatility
FROM {{priced_hours}}
GROUP BY ALL
