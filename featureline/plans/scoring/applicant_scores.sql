-- Every applicant under each version in `chosen (model_version)`, which the enclosing statement defines.
WITH to_score AS (
    SELECT sk_id_curr AS row_id, model_version, x, target FROM {{applicant_inputs}} a, chosen
)
SELECT row_id AS sk_id_curr, model_version, logit, probability, target, softplus - target * logit AS loss
FROM {{model_logits}} s
JOIN to_score USING (row_id, model_version)
