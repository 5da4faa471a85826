WITH winners AS {{latest_prices}}
SELECT market_id, date_time, price_day_ahead, price_actual, update_id FROM winners
UNION ALL
SELECT market_id, date_time, price_day_ahead, price_actual, NULL
FROM price_history ANTI JOIN winners USING (market_id, date_time)
WHERE date_time IS NOT NULL
