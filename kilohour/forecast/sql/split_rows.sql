-- The usable forecasting rows with their split.
WITH usable AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY date_time) - 1 AS row_index,
           count(*) OVER (PARTITION BY market_id) AS n,
           n - (n + 4) // 5 AS m
    FROM {{model_features}}
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT * EXCLUDE (n, m),
       CASE WHEN row_index >= m THEN 'test'
            WHEN row_index < 4 * m // 5 THEN 'train'
            WHEN row_index < 4 * m // 5 + m // 5 THEN 'validation'
            ELSE 'unused' END AS split
FROM usable
