WITH checked AS (
    SELECT feed, seq, market_id,
           stamp IS NULL AS missing_time,
           stamp IS NOT NULL AND date_time IS NULL AS bad_time,
           list_count(measures) < len(measures) AS missing_measure,
           feed = 'weather' AND city_name IS NULL AS missing_city,
           length(city_name) > 100 AS long_city,
           out_of_range
    FROM {{raw_rows}}
)
SELECT feed, seq, rule, market_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (feed, seq, market_id)) INTO NAME rule VALUE broken)
WHERE broken
