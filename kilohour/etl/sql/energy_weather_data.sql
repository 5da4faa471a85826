SELECT energy.*, avg_temp, avg_wind_speed, avg_humidity
FROM {{clean_energy}} AS energy
JOIN {{weather_statistics}} AS weather USING (market_id, date_time)
