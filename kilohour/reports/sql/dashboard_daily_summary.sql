WITH price_history AS {{clean_energy}}, days AS (
    SELECT market_id, date_time::DATE AS day, count(*) AS n_hours, avg(price_actual) AS avg_price,
           avg(price_difference) AS avg_price_difference, avg(total_load_actual) AS avg_load,
           avg(total_renewable_generation) AS avg_renewable_generation, avg(COLUMNS('^avg_'))
    FROM {{energy_weather_data}}
    GROUP BY market_id, day
)
SELECT days.*, volatility_7d, var_95, cvar_95
FROM days LEFT JOIN {{risk_metrics_daily}} AS risk USING (market_id, day)
