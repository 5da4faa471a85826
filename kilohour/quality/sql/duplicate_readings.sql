SELECT feed, market_id, date_time, city_name, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       CASE WHEN count(DISTINCT offset_minutes) > 1 THEN 'clock_change'
            WHEN count(DISTINCT measures) > 1 THEN 'conflict'
            ELSE 'repeat' END AS cause
FROM {{raw_rows}}
WHERE date_time IS NOT NULL
GROUP BY feed, market_id, date_time, city_name
HAVING count(*) > 1
