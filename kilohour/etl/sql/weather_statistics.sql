SELECT market_id, date_time,
       avg(w.avg_temp) AS avg_temp, max(w.avg_temp) AS max_temp, stddev_samp(w.avg_temp) AS std_temp,
       avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed,
       stddev_samp(wind_speed) AS std_wind_speed,
       avg(humidity) AS avg_humidity, max(humidity) AS max_humidity, stddev_samp(humidity) AS std_humidity
FROM {{clean_weather}} AS w
GROUP BY market_id, date_time
