WITH ranked AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY round(volatility_4w, 6) DESC, market_id)
               AS volatility_rank,
           market_id, volatility_4w, var_95, cvar_95
    FROM {{risk_metrics_weekly}}
    WHERE volatility_4w IS NOT NULL
)
SELECT ranked.*, earlier.volatility_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.market_id = ranked.market_id AND earlier.week_start = ranked.week_start - 7
WHERE ranked.volatility_rank <= 10
