-- The cleaned energy rows with their seq, before the lags are filled backward.
WITH filled AS (
    SELECT seq, market_id,
           last_value(CASE WHEN stamp IS NOT NULL THEN [date_time] END IGNORE NULLS) OVER so_far AS parsed,
           last_value(COLUMNS('^(generation|forecast|total|price)_') IGNORE NULLS) OVER so_far
    FROM {{energy_readings}}
    WINDOW so_far AS (PARTITION BY market_id ORDER BY seq)
), kept AS (
    SELECT *, parsed[1] AS date_time
    FROM filled
    WHERE parsed[1] IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY market_id, parsed)
)
SELECT seq, market_id, date_time, COLUMNS('^generation_'),
       coalesce(list_sum([*COLUMNS('^generation_')]), 0) AS total_renewable_generation,
       COLUMNS('^(forecast|total_load|price)_'),
       price_actual - price_day_ahead AS price_difference,
       lag(price_actual, 1) OVER in_order AS price_lag_1d,
       lag(price_actual, 7) OVER in_order AS price_lag_7d,
       lag(price_actual, 30) OVER in_order AS price_lag_30d
FROM kept
WINDOW in_order AS (PARTITION BY market_id ORDER BY seq)
