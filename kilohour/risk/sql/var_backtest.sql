SELECT market_id, date_trunc('month', day)::DATE AS month_start, count(*) AS n_tested,
       count(*) FILTER (breach) AS n_breaches, n_breaches / n_tested AS breach_rate,
       count(DISTINCT day) FILTER (breach) AS breach_days,
       avg(var_95 - price_actual) FILTER (breach) AS mean_shortfall,
       avg(var_95 - cvar_95) FILTER (breach) AS expected_shortfall
FROM {{tested_prices}}
GROUP BY market_id, month_start
