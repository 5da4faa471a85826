SELECT market_id,
       least(10, greatest(0, floor(10 * total_renewable_generation / total_load_actual)))::INTEGER AS share_band,
       count(*) AS n_hours, avg(price_actual) AS avg_price, stddev_samp(price_actual) AS volatility,
       quantile_cont(price_actual, 0.05) AS var_95,
       avg(hours.avg_temp) AS avg_temp, avg(hours.avg_wind_speed) AS avg_wind_speed
FROM {{energy_weather_data}} AS hours
WHERE price_actual IS NOT NULL AND total_load_actual > 0
GROUP BY market_id, share_band
