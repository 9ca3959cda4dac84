SELECT decision_id, model_version, logit, probability FROM {{backtest_scores}}
