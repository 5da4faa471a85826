-- Both feeds' rows in one shape, with their texts both as stored and as understood.
SELECT 'energy' AS feed, seq, r.market_id, f.time_text, stamp, date_time, offset_minutes,
       NULL::VARCHAR AS stored_city, NULL::VARCHAR AS city_name, r.price_actual AS reading, measures,
       list_min(measures[:11]) < 0 AS out_of_range
FROM (SELECT *, [*COLUMNS('^(generation|forecast|total|price)_')] AS measures FROM {{energy_readings}}) AS r
JOIN energy_feed AS f USING (seq)
UNION ALL
SELECT 'weather', seq, r.market_id, f.dt_iso, stamp, date_time, offset_minutes, f.city_name, r.city_name,
       r.temp_max, [r.temp_min, r.temp_max, r.wind_speed, r.humidity],
       r.wind_speed < 0 OR r.humidity < 0 OR r.humidity > 100 OR r.temp_min > r.temp_max
FROM {{weather_readings}} AS r
JOIN weather_feed AS f USING (seq)
