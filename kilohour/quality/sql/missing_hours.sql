SELECT feed, market_id, city_name, date_time AS last_seen,
       lead(date_time) OVER (PARTITION BY feed, market_id, city_name ORDER BY date_time) AS next_seen,
       ceil(epoch(next_seen - last_seen) / 3600)::BIGINT - 1 AS hours_missing
FROM (
    SELECT 'energy' AS feed, market_id, NULL::VARCHAR AS city_name, date_time FROM {{clean_energy}}
    UNION ALL
    SELECT 'weather', market_id, city_name, date_time FROM {{clean_weather}}
)
QUALIFY hours_missing > 0
