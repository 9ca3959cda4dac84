WITH found AS MATERIALIZED (
    SELECT decision_id, sk_id_curr, o.* EXCLUDE (sk_id_curr), {{promoted_version}} AS model_version
    FROM loan_decisions
    LEFT JOIN {{feature_store_refresh}} o USING (sk_id_curr)
), to_score AS (
    SELECT decision_id AS row_id, model_version,
           list_transform(
               [amt_income_total::DOUBLE, amt_credit, amt_annuity, days_birth, days_employed,
                bureau_credit_count, bureau_credit_active_count, bureau_credit_days_enddate_mean,
                bureau_amt_credit_sum, bureau_amt_credit_sum_overdue],
               lambda v: if(v IS NULL OR isnan(v), 0, v)) AS x
    FROM found
    WHERE len(list_filter(x, lambda v: isinf(v))) = 0
)
SELECT found.*, probability
FROM found
LEFT JOIN {{model_logits}} s ON row_id = decision_id
