-- The raw energy rows with every missing value as null, and their time where it is readable.
-- NaN is recognised by its text, as DuckDB may answer isnan from Parquet statistics, which omit NaN.
SELECT seq, market_id,
       nullif(trim(time_text, ' '), '') AS stamp,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?')
                 AND stamp NOT LIKE '0000%'
            THEN try_cast(stamp[:19] AS TIMESTAMP) END AS date_time,
       CASE WHEN date_time IS NOT NULL AND len(stamp) > 19
            THEN stamp[20:22]::INTEGER * 60 + (stamp[20] || stamp[24:25])::INTEGER END AS offset_minutes,
       CASE WHEN COLUMNS('^(generation|forecast|total|price)_')::VARCHAR NOT LIKE '%nan'
            THEN COLUMNS('^(generation|forecast|total|price)_') END
FROM (SELECT * EXCLUDE (generation_thermal, generation_tidal) FROM energy_feed)
