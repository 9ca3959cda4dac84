WITH logged AS MATERIALIZED (
    SELECT *, [delivery_id, pos] AS row_id, {{promoted_version}} AS model_version FROM {{landed_entries}}
), to_score AS (
    SELECT row_id, model_version, x FROM logged WHERE len(list_filter(x, lambda v: isfinite(v))) = 10
)
SELECT delivery_id, pos, prediction_prob AS logged_probability, model_version, probability,
       CASE WHEN isfinite(prediction_prob) THEN probability - prediction_prob END AS score_change
FROM logged
LEFT JOIN {{model_logits}} s USING (row_id, model_version)
