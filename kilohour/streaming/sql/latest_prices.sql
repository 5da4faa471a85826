SELECT market_id, date_time, price_day_ahead, price_actual, published_at, update_id,
       count(*) OVER (PARTITION BY market_id, date_time) AS n_versions
FROM (SELECT DISTINCT * FROM price_updates WHERE date_time IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY market_id, date_time ORDER BY published_at DESC, update_id DESC) = 1
