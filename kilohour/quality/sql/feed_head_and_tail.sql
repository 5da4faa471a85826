WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, market_id ORDER BY seq) - 1 AS row_index,
           count(*) OVER (PARTITION BY feed, market_id) AS n_rows
    FROM {{raw_rows}}
)
SELECT feed, market_id, side, seq, row_index, time_text, date_time, stored_city AS city_name, reading
FROM (SELECT *, unnest(['head', 'tail']) AS side FROM numbered)
WHERE CASE side WHEN 'head' THEN row_index < 5 ELSE row_index >= n_rows - 5 END
