WITH limited AS (
    SELECT *, quantile_cont(price_actual, 0.05) OVER (
                  PARTITION BY market_id ORDER BY date_time
                  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
              ) - price_actual AS shortfall
    FROM {{priced_hours}}
), linked AS (
    SELECT *, lag(shortfall) OVER in_order > 1e-9
              AND lag(date_time) OVER in_order >= date_time - INTERVAL 1 HOUR AS continues
    FROM limited
    WINDOW in_order AS (PARTITION BY market_id ORDER BY date_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY market_id ORDER BY date_time) AS episode
    FROM linked
    WHERE shortfall > 1e-9
)
SELECT market_id, min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS n_hours,
       min(price_actual) AS lowest_price, sum(shortfall) AS total_shortfall
FROM numbered
GROUP BY market_id, episode
