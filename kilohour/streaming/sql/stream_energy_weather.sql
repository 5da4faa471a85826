SELECT * EXCLUDE (price_lag_1d, price_lag_7d, price_lag_30d) FROM {{energy_weather_data}}
