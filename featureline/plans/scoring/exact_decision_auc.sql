WITH to_score AS (
    SELECT {'decision': decision_id, 'target': target} AS row_id, model_version, x
    FROM {{decision_inputs}} d
    JOIN model_versions ON event_timestamp IS NOT NULL AND target IN (0, 1)
), scores AS MATERIALIZED (
    SELECT model_version, row_id.target, logit FROM {{model_logits}}
), pairs AS (
    SELECT model_version, avg((sign(p.logit - n.logit) + 1) / 2) AS auc
    FROM scores p JOIN scores n USING (model_version)
    WHERE p.target = 1 AND n.target = 0
    GROUP BY ALL
)
SELECT model_version, count(*) AS decisions, sum(target)::BIGINT AS defaults, any_value(auc) AS auc
FROM scores
LEFT JOIN pairs USING (model_version)
GROUP BY ALL
