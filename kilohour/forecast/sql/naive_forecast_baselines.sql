WITH guessed AS (
    SELECT market_id, split, price_actual,
           lag(price_actual, 1) OVER within_split AS previous_row,
           lag(price_actual, 24) OVER within_split AS previous_day,
           price_day_ahead AS day_ahead,
           avg(price_actual) FILTER (split = 'train') OVER (PARTITION BY market_id) AS train_mean
    FROM {{split_rows}}
    WINDOW within_split AS (PARTITION BY market_id, split ORDER BY date_time)
    QUALIFY split = 'test' AND previous_day IS NOT NULL
)
SELECT market_id, baseline, count(*) AS n_samples, sqrt(avg((guess - price_actual) ** 2)) AS rmse_price,
       rmse_price / span AS rmse_scaled
FROM (UNPIVOT guessed ON previous_row, previous_day, day_ahead, train_mean INTO NAME baseline VALUE guess)
JOIN {{minmax_bounds}} AS bounds USING (market_id)
WHERE measure = 'price_actual'
GROUP BY market_id, baseline, span
