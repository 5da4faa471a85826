WITH filled AS (
    SELECT seq, market_id,
           last_value(CASE WHEN stamp IS NOT NULL THEN [date_time] END IGNORE NULLS) OVER so_far AS parsed,
           last_value(COLUMNS('city|temp|wind|humidity') IGNORE NULLS) OVER so_far
    FROM {{weather_readings}}
    WINDOW so_far AS (PARTITION BY market_id ORDER BY seq)
)
SELECT market_id, parsed[1] AS date_time, city_name, (temp_min + temp_max) / 2 AS avg_temp,
       wind_speed, humidity
FROM filled
WHERE parsed[1] IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY market_id, parsed, city_name)
