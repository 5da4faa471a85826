WITH days AS (
    SELECT d.market_id, d.day, list(p.price_actual) AS frame,
           quantile_cont(p.price_actual, [0.1, 0.9, 0.05, 0.95, 0.01, 0.99]) AS limits
    FROM {{daily_bars}} AS d
    JOIN {{priced_hours}} AS p
        ON p.market_id = d.market_id AND p.date_time BETWEEN d.day - INTERVAL 6 DAY AND d.day
    GROUP BY ALL
), cases AS (
    SELECT market_id, day, frame, unnest([90, 90, 95, 95, 99, 99]) AS confidence,
           unnest(['low', 'high', 'low', 'high', 'low', 'high']) AS tail, unnest(limits) AS value_at_risk
    FROM days
)
SELECT market_id, day, confidence, tail, value_at_risk, avg(price) AS tail_mean, count(*) AS n_tail
FROM (SELECT * EXCLUDE (frame), unnest(frame) AS price FROM cases)
WHERE CASE tail WHEN 'low' THEN price <= value_at_risk + 1e-9 ELSE price >= value_at_risk - 1e-9 END
GROUP BY ALL
