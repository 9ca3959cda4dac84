WITH to_score AS (
    SELECT decision_id AS row_id, model_version, x
    FROM {{decision_inputs}} d
    JOIN model_aliases ON alias_name = 'prod' AND set_at <= event_timestamp
    QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY set_at DESC, change_id DESC) = 1
)
SELECT d.*, model_version, logit, probability, softplus
FROM loan_decisions d
LEFT JOIN {{model_logits}} s ON row_id = decision_id
