WITH columns AS (
    SELECT 'energy' AS feed, column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE energy_feed)
    UNION ALL
    SELECT 'weather', column_name, column_type, row_number() OVER () FROM (DESCRIBE weather_feed)
), cells AS (
    SELECT 'energy' AS feed, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM energy_feed) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_feed) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT feed, column_name, place::INTEGER AS column_position,
       replace(lower(column_type), 'varchar', 'string') AS data_type, count(cells.feed) AS row_count,
       count(*) FILTER (trim(text, ' ') <> '' AND NOT (column_type = 'DOUBLE' AND text LIKE '%nan')) AS present_count,
       row_count - present_count AS missing_count
FROM columns LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name, place, column_type
