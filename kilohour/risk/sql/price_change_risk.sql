WITH observations AS (
    SELECT p.market_id, p.date_time, p.price_actual - earlier.price_actual AS value
    FROM price_history AS p
    JOIN price_history AS earlier
        ON earlier.market_id = p.market_id AND earlier.date_time = p.date_time - INTERVAL 1 HOUR
), frames AS (
    SELECT market_id, day - INTERVAL 6 DAY AS first_time, day::TIMESTAMP AS last_time FROM {{daily_bars}}
)
SELECT market_id, last_time::DATE AS day, n_values AS n_changes, volatility AS volatility_7d, var_95, cvar_95
FROM {{frame_risk}}
