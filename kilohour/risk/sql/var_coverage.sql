WITH days AS (
    SELECT market_id, day, count(*) AS tested, count(*) FILTER (breach) AS breaches
    FROM {{tested_prices}}
    GROUP BY ALL
), weeks AS (
    SELECT market_id, sum(tested) AS n, sum(breaches) AS b, sum(tested * tested) AS squares
    FROM days
    GROUP BY market_id, date_trunc('week', day)
)
SELECT market_id, sum(n)::BIGINT AS n_tested, sum(b)::BIGINT AS n_breaches,
       n_breaches / n_tested AS breach_rate,
       (n_breaches - n_tested / 20) / sqrt(greatest(sum((b - n / 20) ** 2), sum(squares) * 19 / 400)) AS z_score,
       abs(z_score) > 1.959964 AS is_rejected
FROM weeks
GROUP BY market_id
