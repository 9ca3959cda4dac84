WITH to_score AS (
    SELECT decision_id AS row_id, sk_id_curr, {{promoted_version}} AS model_version,
           [amt_income_total, amt_credit, amt_annuity, days_birth, days_employed,
            bureau_credit_count, bureau_credit_active_count, bureau_credit_days_enddate_mean,
            bureau_amt_credit_sum, bureau_amt_credit_sum_overdue]::DOUBLE[] AS unfilled,
           list_transform(unfilled, lambda v: if(v IS NULL OR isnan(v), 0, v)) AS x
    FROM {{online_lookup}}
)
SELECT row_id AS decision_id, sk_id_curr,
       len(list_filter(unfilled, lambda v: v IS NULL OR isnan(v)))::INTEGER AS filled_features,
       model_version, probability
FROM to_score
JOIN {{model_logits}} s USING (row_id, model_version)
