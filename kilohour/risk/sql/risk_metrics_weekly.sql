WITH observations AS (
    SELECT market_id, date_time, price_actual AS value FROM price_history WHERE date_time IS NOT NULL
), frames AS (
    SELECT market_id, date_trunc('week', date_time) AS last_time, last_time - INTERVAL 28 DAY AS first_time,
           list(value ORDER BY date_time) AS own
    FROM observations
    GROUP BY market_id, last_time
)
SELECT market_id, last_time::DATE AS week_start, list_avg(own) AS avg_price, list_min(own) AS low,
       list_max(own) AS high, own[1] AS op, own[-1] AS cp, volatility AS volatility_4w, var_95, cvar_95
FROM frames JOIN {{frame_risk}} AS risk USING (market_id, last_time)
