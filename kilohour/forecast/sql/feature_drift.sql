SELECT market_id, measure, count(*) FILTER (split = 'test') AS n_test,
       count(*) FILTER (split = 'test' AND scaled < -1e-9) AS n_below,
       count(*) FILTER (split = 'test' AND scaled > 1 + 1e-9) AS n_above,
       avg(scaled) FILTER (split = 'test') - avg(scaled) FILTER (split <> 'test') AS mean_shift
FROM {{scaled_cells}}
GROUP BY market_id, measure
