WITH priced AS {{priced_hours}}, grid AS (
    SELECT market_id,
           unnest(generate_series(date_trunc('hour', min(date_time)), max(date_time), INTERVAL 1 HOUR)) AS hour
    FROM priced
    GROUP BY market_id
)
SELECT grid.market_id, hour AS date_time, price_actual, priced.date_time AS source_time,
       priced.date_time < hour AS is_filled
FROM grid ASOF JOIN priced ON grid.market_id = priced.market_id AND hour >= priced.date_time
