WITH cases AS (
    SELECT p.market_id, date_trunc('week', p.date_time)::DATE AS week_start,
           p.price_actual AS y, before.price_actual AS a, p.price_day_ahead AS b
    FROM price_history AS p
    JOIN price_history AS before
        ON before.market_id = p.market_id AND before.date_time = p.date_time - INTERVAL 1 HOUR
    WHERE y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
), models AS (
    SELECT weeks.market_id, weeks.week_start, count(*) AS n_train,
           var_pop(a) + 0.001 AS aa, var_pop(b) + 0.001 AS bb, covar_pop(a, b) AS ab,
           (covar_pop(a, y) - ab / bb * covar_pop(b, y)) / (aa - ab / bb * ab) AS weight_a,
           (covar_pop(b, y) - ab * weight_a) / bb AS weight_b,
           avg(y) - weight_a * avg(a) - weight_b * avg(b) AS intercept
    FROM (SELECT DISTINCT market_id, week_start FROM cases) AS weeks
    JOIN cases ON cases.market_id = weeks.market_id AND cases.week_start < weeks.week_start
    GROUP BY weeks.market_id, weeks.week_start
    HAVING count(*) >= 168
)
SELECT market_id, week_start, n_train, count(*) AS n_test,
       sqrt(avg((intercept + weight_a * a + weight_b * b - y) ** 2)) AS model_rmse,
       sqrt(avg((a - y) ** 2)) AS naive_rmse
FROM models JOIN cases USING (market_id, week_start)
GROUP BY market_id, week_start, n_train
