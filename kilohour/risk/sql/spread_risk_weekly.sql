WITH observations AS (
    SELECT market_id, date_time, price_actual - price_day_ahead AS value
    FROM price_history
    WHERE date_time IS NOT NULL
), frames AS (
    SELECT market_id, date_trunc('week', date_time) AS last_time, last_time - INTERVAL 28 DAY AS first_time,
           avg(value) AS avg_spread
    FROM observations
    GROUP BY market_id, last_time
)
SELECT market_id, last_time::DATE AS week_start, avg_spread, n_values AS n_spreads,
       volatility AS volatility_4w, var_95, cvar_95
FROM frames JOIN {{frame_risk}} AS risk USING (market_id, last_time)
