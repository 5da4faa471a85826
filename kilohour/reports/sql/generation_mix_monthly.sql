WITH months AS (
    SELECT market_id, date_trunc('month', date_time)::DATE AS month_start,
           sum(total_renewable_generation) AS total, coalesce(sum(COLUMNS('^generation_')), 0)
    FROM {{clean_energy}}
    GROUP BY market_id, month_start
)
SELECT market_id, month_start, source, generation, generation / nullif(total, 0) AS share
FROM (UNPIVOT months ON COLUMNS('^generation_') INTO NAME source VALUE generation)
