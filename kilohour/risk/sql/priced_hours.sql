SELECT market_id, date_time, price_actual
FROM price_history
WHERE date_time IS NOT NULL AND price_actual IS NOT NULL
