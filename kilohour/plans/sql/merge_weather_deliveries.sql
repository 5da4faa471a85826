WITH arrivals AS (
    SELECT * FROM weather_feed UNION ALL BY NAME SELECT * FROM {{extract_weather_csv}}
)
SELECT * FROM (
    WITH weather_feed AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY seq NULLS LAST, file_id, line_no) AS seq) FROM arrivals
    )
    SELECT * FROM {{weather_statistics}}
)
