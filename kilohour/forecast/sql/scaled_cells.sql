-- One row per usable row and measure, with the market's bounds for that measure.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (row_index) FROM {{split_rows}})
    ON COLUMNS(* EXCLUDE (market_id, date_time, split)) INTO NAME measure VALUE value
), bounds AS (
    SELECT market_id, measure, count(*) AS n_rows, min(value) AS low, max(value) AS high,
           CASE WHEN high - low < 1e-9 THEN 1 ELSE high - low END AS span
    FROM cells
    WHERE split <> 'test'
    GROUP BY market_id, measure
)
SELECT *, (value - low) / span AS scaled FROM cells JOIN bounds USING (market_id, measure)
