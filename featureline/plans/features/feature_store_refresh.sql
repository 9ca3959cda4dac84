SELECT sk_id_curr,
       a.event_timestamp AS application_ts,
       amt_income_total::FLOAT AS amt_income_total,
       amt_credit::FLOAT AS amt_credit,
       amt_annuity::FLOAT AS amt_annuity,
       days_birth,
       days_employed,
       b.event_timestamp AS bureau_ts,
       bureau_credit_count,
       bureau_credit_active_count,
       bureau_credit_days_enddate_mean::FLOAT AS bureau_credit_days_enddate_mean,
       bureau_amt_credit_sum::FLOAT AS bureau_amt_credit_sum,
       bureau_amt_credit_sum_overdue::FLOAT AS bureau_amt_credit_sum_overdue
FROM {{greatest_application_rows}} a
FULL JOIN {{build_bureau_features}} b USING (sk_id_curr)
WHERE sk_id_curr IS NOT NULL
