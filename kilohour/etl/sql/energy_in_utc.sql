SELECT market_id, date_time - to_minutes(offset_minutes) AS utc_time, * EXCLUDE (seq, market_id, stamp)
FROM {{energy_readings}}
WHERE offset_minutes IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY market_id, utc_time)
