WITH chosen AS (
    SELECT model_version FROM model_versions
), scores AS MATERIALIZED (
    SELECT * FROM {{applicant_scores}} WHERE target IS NOT NULL
), pairs AS (
    SELECT model_version, avg((sign(p.logit - n.logit) + 1) / 2) AS auc
    FROM scores p JOIN scores n USING (model_version)
    WHERE p.target = 1 AND n.target = 0
    GROUP BY ALL
)
SELECT model_version, count(target) AS applicants, count(*) FILTER (target = 1) AS defaults,
       avg(loss) AS log_loss, any_value(auc) AS auc
FROM chosen
LEFT JOIN scores USING (model_version)
LEFT JOIN pairs USING (model_version)
GROUP BY ALL
