SELECT market_id, date_trunc('month', date_time)::DATE AS month_start, quantity, count(miss) AS n_hours,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT market_id, date_time, unnest(['solar', 'wind', 'load', 'price']) AS quantity,
           unnest([generation_solar - forecast_solar_day_ahead,
                   generation_wind_onshore - forecast_wind_onshore_day_ahead,
                   total_load_actual - total_load_forecast,
                   price_actual - price_day_ahead]) AS miss
    FROM {{clean_energy}}
)
GROUP BY ALL
