SELECT sk_id_curr, model_version, logit, probability FROM {{promoted_scores}}
