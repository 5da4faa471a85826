SELECT d.market_id, d.day, d.var_95, d.cvar_95, p.price_actual, d.var_95 - p.price_actual > 1e-9 AS breach
FROM {{risk_metrics_daily}} AS d
JOIN {{priced_hours}} AS p
    ON p.market_id = d.market_id AND p.date_time::DATE = d.day AND p.date_time > d.day
WHERE d.var_95 IS NOT NULL
