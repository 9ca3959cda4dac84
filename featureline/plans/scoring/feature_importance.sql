WITH variants AS (
    SELECT model_version, feature, place, scaler_mean[list_position(feature_names, feature)] AS mean
    FROM model_versions, (SELECT place, feature FROM {{feature_names}} UNION ALL SELECT 0, 'none') f
    WHERE model_version = {{promoted_version}}
), to_score AS (
    SELECT {'applicant': sk_id_curr, 'feature': feature, 'target': target} AS row_id, model_version,
           list_transform(x, lambda v, i: if(i = place, mean, v)) AS x
    FROM {{applicant_inputs}} a
    JOIN variants ON target IS NOT NULL
), scores AS MATERIALIZED (
    SELECT row_id.applicant, row_id.feature, probability, softplus - row_id.target * logit AS loss
    FROM {{model_logits}}
), effects AS (
    SELECT s.feature, avg(abs(s.probability - b.probability)) AS mean_abs_change,
           avg(s.loss) AS log_loss, avg(b.loss) AS base_log_loss
    FROM scores s JOIN scores b USING (applicant)
    WHERE s.feature <> 'none' AND b.feature = 'none'
    GROUP BY ALL
)
SELECT feature, mean_abs_change, log_loss, base_log_loss,
       (row_number() OVER (ORDER BY log_loss DESC, feature))::INTEGER AS importance_rank
FROM {{feature_names}} f
LEFT JOIN effects USING (feature)
