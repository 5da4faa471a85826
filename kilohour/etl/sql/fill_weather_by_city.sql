WITH kept AS (
    SELECT *, list_count([temp_min, temp_max, wind_speed, humidity]) AS n_given
    FROM {{weather_readings}}
    WHERE date_time IS NOT NULL AND city_name IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY market_id, city_name, date_time)
), filled AS (
    SELECT market_id, date_time, city_name, n_given,
           last_value(COLUMNS('temp|wind|humidity') IGNORE NULLS)
               OVER (PARTITION BY market_id, city_name ORDER BY date_time)
    FROM kept
)
SELECT market_id, date_time, city_name, (temp_min + temp_max) / 2 AS avg_temp, wind_speed, humidity,
       (list_count([temp_min, temp_max, wind_speed, humidity]) - n_given)::INTEGER AS n_filled
FROM filled
