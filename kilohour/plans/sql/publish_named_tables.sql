WITH price_history AS {{clean_energy}}
SELECT j.market_id, j.date_time, j.price_actual, j.total_load_actual, j.total_renewable_generation, j.avg_temp,
       h.volatility_1d, h.var_95 AS var_hourly, h.cvar_95 AS cvar_hourly,
       d.volatility_7d, d.var_95 AS var_daily, d.cvar_95 AS cvar_daily,
       w.volatility_4w, w.var_95 AS var_weekly, w.cvar_95 AS cvar_weekly
FROM {{energy_weather_data}} AS j
LEFT JOIN {{risk_metrics_hourly}} AS h ON h.market_id = j.market_id AND h.date_time = j.date_time
LEFT JOIN {{risk_metrics_daily}} AS d ON d.market_id = j.market_id AND d.day = j.date_time::DATE
LEFT JOIN {{risk_metrics_weekly}} AS w ON w.market_id = j.market_id AND w.week_start = date_trunc('week', j.date_time)
