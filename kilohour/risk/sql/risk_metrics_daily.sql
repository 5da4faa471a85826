WITH bars AS {{daily_bars}}, observations AS (
    SELECT market_id, date_time, price_actual AS value FROM price_history
), frames AS (
    SELECT market_id, day - INTERVAL 6 DAY AS first_time, day::TIMESTAMP AS last_time FROM bars
)
SELECT bars.* EXCLUDE (n_prices, is_complete), volatility AS volatility_7d, var_95, cvar_95
FROM bars
JOIN {{frame_risk}} AS risk ON risk.market_id = bars.market_id AND risk.last_time = bars.day
WHERE is_complete
