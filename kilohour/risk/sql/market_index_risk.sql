WITH observations AS (
    SELECT 0 AS market_id, date_time, count(*) AS n_markets, avg(price_actual) AS value
    FROM {{priced_hours}}
    GROUP BY date_time
), frames AS (
    SELECT market_id, date_time - INTERVAL 23 HOUR AS first_time, date_time AS last_time FROM observations
)
SELECT date_time, n_markets, value AS index_price, volatility AS volatility_1d, var_95, cvar_95
FROM observations JOIN {{frame_risk}} AS risk ON last_time = date_time
