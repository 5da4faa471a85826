SELECT *, avg(price_actual) OVER week AS trailing_mean,
       stddev_samp(price_actual) OVER week AS trailing_volatility,
       (price_actual - trailing_mean) / trailing_volatility AS z_score
FROM {{priced_hours}}
WINDOW week AS (
    PARTITION BY market_id ORDER BY date_time
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW
)
QUALIFY count(*) OVER week >= 24
    AND min(price_actual) OVER week < max(price_actual) OVER week
    AND abs(z_score) > 3
