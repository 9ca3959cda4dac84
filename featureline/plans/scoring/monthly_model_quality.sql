WITH scores AS MATERIALIZED (
    SELECT *, date_trunc('month', event_timestamp)::DATE AS month_start
    FROM {{backtest_scores}}
    WHERE model_version IS NOT NULL
), pairs AS (
    SELECT p.month_start, p.channel, avg((sign(p.logit - n.logit) + 1) / 2) AS auc
    FROM scores p
    JOIN scores n ON n.month_start = p.month_start AND n.channel IS NOT DISTINCT FROM p.channel
    WHERE p.target = 1 AND n.target = 0
    GROUP BY ALL
)
SELECT s.month_start, s.channel, count(*) AS decisions, count(*) FILTER (target IN (0, 1)) AS labelled,
       count(*) FILTER (target = 1) AS defaults, avg(probability) AS mean_probability,
       avg(softplus - target * logit) FILTER (target IN (0, 1)) AS log_loss, any_value(auc) AS auc
FROM scores s
LEFT JOIN pairs p ON p.month_start = s.month_start AND p.channel IS NOT DISTINCT FROM s.channel
GROUP BY ALL
