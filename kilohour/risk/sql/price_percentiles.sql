SELECT market_id, count(*) AS n_prices,
       quantile_cont(price_actual, 0.01) AS p01, quantile_cont(price_actual, 0.05) AS p05,
       quantile_cont(price_actual, 0.5) AS p50,
       quantile_cont(price_actual, 0.95) AS p95, quantile_cont(price_actual, 0.99) AS p99
FROM {{priced_hours}}
GROUP BY ROLLUP (market_id)
