WITH observations AS (
    SELECT market_id, date_time, price_actual AS value FROM price_history WHERE date_time IS NOT NULL
), frames AS (
    SELECT market_id, date_time - INTERVAL 23 HOUR AS first_time, date_time AS last_time FROM observations
)
SELECT o.market_id, o.date_time, o.value AS price_actual, volatility AS volatility_1d, var_95, cvar_95
FROM observations AS o
JOIN {{frame_risk}} AS risk ON risk.market_id = o.market_id AND risk.last_time = o.date_time
