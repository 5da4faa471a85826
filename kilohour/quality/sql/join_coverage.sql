SELECT market_id, date_trunc('month', date_time)::DATE AS month_start,
       count(*) FILTER (in_energy AND in_weather) AS n_both,
       count(*) FILTER (in_weather IS NULL) AS n_energy_only,
       count(*) FILTER (in_energy IS NULL) AS n_weather_only,
       count(usable) AS n_usable
FROM (SELECT market_id, date_time, true AS in_energy FROM {{clean_energy}})
FULL JOIN (SELECT DISTINCT market_id, date_time, true AS in_weather FROM {{clean_weather}})
    USING (market_id, date_time)
LEFT JOIN (SELECT market_id, date_time, true AS usable FROM {{split_rows}}) USING (market_id, date_time)
GROUP BY ALL
