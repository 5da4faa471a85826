WITH cells AS (
    SELECT market_id, measure, present,
           count(*) FILTER (present) OVER (PARTITION BY market_id, measure ORDER BY seq) AS n_seen
    FROM (
        UNPIVOT (SELECT seq, market_id, COLUMNS('^(generation|forecast|total|price)_') IS NOT NULL
                 FROM {{energy_readings}})
        ON COLUMNS(* EXCLUDE (seq, market_id)) INTO NAME measure VALUE present
    )
), runs AS (
    SELECT market_id, measure, n_seen, count(*) AS n, count(*) FILTER (NOT present AND n_seen > 0) AS filled
    FROM cells
    GROUP BY market_id, measure, n_seen
)
SELECT market_id, measure, sum(n)::BIGINT AS n_rows,
       coalesce(max(n) FILTER (n_seen = 0), 0) AS n_leading, sum(filled)::BIGINT AS n_filled,
       count(*) FILTER (filled > 0) AS n_runs, max(filled) AS longest_run
FROM runs
GROUP BY market_id, measure
