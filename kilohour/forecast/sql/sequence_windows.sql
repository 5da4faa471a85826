SELECT market_id, date_time, split, min(date_time) OVER before AS window_start,
       max(date_time) OVER before AS window_end, list(features) OVER before AS x, price_actual::FLOAT AS y
FROM (
    SELECT *, [*COLUMNS(* EXCLUDE (market_id, date_time, split, price_actual, price_restored))]::FLOAT[] AS features
    FROM {{minmax_scale}}
)
WINDOW before AS (PARTITION BY market_id, split ORDER BY date_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 24
