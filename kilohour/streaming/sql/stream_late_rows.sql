SELECT seq, market_id, date_time,
       max(date_time) OVER (
           PARTITION BY market_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_time,
       epoch(newest_time - date_time) / 3600 AS hours_late
FROM {{energy_readings}}
QUALIFY hours_late > 24
