WITH extracted AS (
    SELECT 'energy' AS table_name, market_id, count(*) AS rows_extracted FROM energy_feed GROUP BY ALL
    UNION ALL
    SELECT 'weather', market_id, count(*) FROM weather_feed GROUP BY ALL
), loaded AS (
    SELECT 'energy' AS table_name, market_id, date_time, price_actual AS value FROM {{clean_energy}}
    UNION ALL
    SELECT 'weather', market_id, date_time, avg_temp FROM {{clean_weather}}
)
SELECT table_name, market_id, rows_extracted, count(date_time) AS rows_loaded,
       min(date_time) AS first_time, max(date_time) AS last_time, avg(value) AS mean_value
FROM extracted LEFT JOIN loaded USING (table_name, market_id)
GROUP BY ALL
