WITH energy_feed AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq, *,
           NULL AS generation_thermal, NULL AS generation_tidal
    FROM {{extract_energy_csv}}
), weather_feed AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq, * FROM {{extract_weather_csv}}
)
SELECT * FROM {{reload_summary}}
