SELECT market_id, date_trunc('month', date_time)::DATE AS month_start, source,
       avg(price_actual) AS avg_price,
       weighted_avg(price_actual, CASE WHEN generation > 0 THEN generation END) AS capture_price,
       capture_price / nullif(avg_price, 0) AS capture_rate
FROM {{clean_energy}} UNPIVOT INCLUDE NULLS (generation FOR source IN (COLUMNS('^generation_')))
GROUP BY market_id, month_start, source
