WITH updated AS {{price_upsert}}
SELECT * FROM (WITH price_history AS (SELECT * FROM updated) SELECT * FROM {{risk_metrics_daily}})
