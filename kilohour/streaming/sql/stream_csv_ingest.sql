-- The file's id takes the place of seq, so that parsed times keep their file.
WITH energy_feed AS (
    SELECT file_id AS seq, *, NULL AS generation_thermal, NULL AS generation_tidal FROM {{extract_energy_csv}}
), weather_feed AS (
    SELECT file_id AS seq, * FROM {{extract_weather_csv}}
), staged AS (
    SELECT seq AS file_id, count(*) AS n, min(date_time) AS first_time, max(date_time) AS last_time
    FROM (SELECT seq, date_time FROM {{energy_readings}} UNION ALL SELECT seq, date_time FROM {{weather_readings}})
    GROUP BY seq
), refused AS (
    SELECT file_id, count(*) AS n FROM {{delivered_fields}} WHERE is_overlong GROUP BY file_id
)
SELECT file_id, market_id, feed, coalesce(staged.n, 0) AS rows_staged,
       coalesce(refused.n, 0) AS lines_quarantined, first_time, last_time
FROM csv_files LEFT JOIN staged USING (file_id) LEFT JOIN refused USING (file_id)
WHERE feed IN ('energy', 'weather')
