-- Changes more than 1,000 rows back weigh less than 1e-26 and are left out of the recursion.
WITH changes AS (
    SELECT market_id, date_time,
           price_actual - lag(price_actual) OVER (PARTITION BY market_id ORDER BY date_time) AS price_change
    FROM {{priced_hours}}
    QUALIFY price_change IS NOT NULL
)
SELECT *, sqrt(list_reduce(
           list(price_change ** 2) OVER (PARTITION BY market_id ORDER BY date_time ROWS 1000 PRECEDING),
           lambda variance, square: 0.94 * variance + 0.06 * square
       )) AS ewma_volatility
FROM changes
