SELECT sk_id_curr, target,
       [amt_income_total, amt_credit, amt_annuity, days_birth, days_employed,
        bureau_credit_count, bureau_credit_active_count, bureau_credit_days_enddate_mean,
        bureau_amt_credit_sum, bureau_amt_credit_sum_overdue]::DOUBLE[] AS unfilled,
       list_transform(unfilled, lambda v: if(v IS NULL OR isnan(v), 0, v)) AS x
FROM {{greatest_application_rows}} a
LEFT JOIN {{build_bureau_features}} b USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, max(if(target = 1, 1, 0)) AS target FROM application_train GROUP BY ALL) l
    USING (sk_id_curr)
