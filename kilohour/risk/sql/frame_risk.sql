-- Risk metrics per frame. The enclosing query defines frames (market_id, first_time, last_time)
-- and observations (market_id, date_time, value).
WITH members AS (
    SELECT f.market_id, f.last_time, o.value,
           quantile_cont(o.value, 0.05) OVER (PARTITION BY f.market_id, f.last_time) AS var_95
    FROM frames AS f
    LEFT JOIN observations AS o
        ON o.market_id = f.market_id AND o.date_time BETWEEN f.first_time AND f.last_time
)
SELECT market_id, last_time, count(value) AS n_values, stddev_samp(value) AS volatility, var_95,
       avg(value) FILTER (value <= var_95 + 1e-9) AS cvar_95
FROM members
GROUP BY market_id, last_time, var_95
