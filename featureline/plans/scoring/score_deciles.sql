WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY logit DESC, sk_id_curr) - 1) // count(*) OVER () + 1 AS decile
    FROM {{promoted_scores}}
    WHERE target IS NOT NULL
), deciles AS (
    SELECT decile::INTEGER AS decile, count(*) AS applicants, sum(target)::BIGINT AS defaults,
           avg(probability) AS mean_probability, avg(target) AS default_rate
    FROM ranked
    GROUP BY ALL
)
SELECT *, sum(defaults) OVER (ORDER BY decile) / nullif(sum(defaults) OVER (), 0) AS captured_share
FROM deciles
