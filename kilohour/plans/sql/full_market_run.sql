WITH price_history AS {{clean_energy}}, stored (table_name, market_id, day, value) AS (
    SELECT 'energy', market_id, date_time::DATE, price_actual FROM price_history
    UNION ALL SELECT 'weather', market_id, date_time::DATE, avg_temp FROM {{clean_weather}}
    UNION ALL SELECT 'energy_weather_data', market_id, date_time::DATE, avg_temp FROM {{energy_weather_data}}
    UNION ALL SELECT 'risk_metrics_hourly', market_id, date_time::DATE, cvar_95 FROM {{risk_metrics_hourly}}
    UNION ALL SELECT 'risk_metrics_daily', market_id, day, cvar_95 FROM {{risk_metrics_daily}}
    UNION ALL SELECT 'risk_metrics_weekly', market_id, week_start, cvar_95 FROM {{risk_metrics_weekly}}
)
SELECT table_name, market_id, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
       avg(value) AS mean_value
FROM stored
GROUP BY ALL
