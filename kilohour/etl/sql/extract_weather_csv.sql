WITH named AS (
    SELECT file_id, line_no, market_id, map(header, list_resize(fields, len(header))) AS field
    FROM {{delivered_fields}}
    WHERE feed = 'weather' AND NOT is_overlong
), typed AS (
    SELECT file_id, line_no, market_id,
           field['dt_iso'] AS dt_iso,
           field['city_name'] AS city_name,
           try_cast(field['temp_min'] AS DOUBLE) AS temp_min,
           try_cast(field['temp_max'] AS DOUBLE) AS temp_max,
           try_cast(field['wind_speed'] AS DOUBLE) AS wind_speed,
           try_cast(field['humidity'] AS DOUBLE) AS humidity
    FROM named
)
SELECT file_id, line_no, market_id,
       CASE WHEN dt_iso NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN dt_iso END AS dt_iso,
       CASE WHEN city_name NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN city_name END AS city_name,
       CASE WHEN isfinite(COLUMNS('temp|wind|humidity')) THEN COLUMNS('temp|wind|humidity') END
FROM typed
