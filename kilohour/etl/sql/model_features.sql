SELECT *
FROM {{weather_statistics}} AS weather
LEFT JOIN {{clean_energy}} AS energy USING (market_id, date_time)
