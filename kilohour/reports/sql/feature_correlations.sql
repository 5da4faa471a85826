WITH cells AS (
    SELECT *
    FROM {{model_features}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (market_id, date_time))))
), pairs AS (
    SELECT a.market_id, a.measure AS measure_a, b.measure AS measure_b,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
           CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells AS a
    JOIN cells AS b ON a.market_id = b.market_id AND a.date_time = b.date_time AND a.measure < b.measure
)
SELECT market_id, measure_a, measure_b, count(x) AS n_rows,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY market_id, measure_a, measure_b
