SELECT * EXCLUDE (seq, price_lag_1d, price_lag_7d, price_lag_30d),
       last_value(COLUMNS('^price_lag_') IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY seq DESC)
FROM {{lagged_energy}}
