SELECT stage, market_id, city_name, count(*) AS row_count,
       row_number() OVER (PARTITION BY stage, market_id ORDER BY count(*) DESC, city_name) AS city_rank
FROM (
    SELECT 'raw' AS stage, market_id, city_name FROM weather_feed
    UNION ALL
    SELECT 'clean', market_id, city_name FROM {{clean_weather}}
)
WHERE trim(city_name, ' ') <> ''
GROUP BY stage, market_id, city_name
