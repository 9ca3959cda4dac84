WITH scaler AS (
    SELECT list(mean_value ORDER BY pos) AS m, list(scale ORDER BY pos) AS s FROM {{scaler_fit}}
)
SELECT sk_id_curr,
       target IS NOT NULL AS in_fit,
       (x[1] - m[1]) / s[1] AS amt_income_total,
       (x[2] - m[2]) / s[2] AS amt_credit,
       (x[3] - m[3]) / s[3] AS amt_annuity,
       (x[4] - m[4]) / s[4] AS days_birth,
       (x[5] - m[5]) / s[5] AS days_employed,
       (x[6] - m[6]) / s[6] AS bureau_credit_count,
       (x[7] - m[7]) / s[7] AS bureau_credit_active_count,
       (x[8] - m[8]) / s[8] AS bureau_credit_days_enddate_mean,
       (x[9] - m[9]) / s[9] AS bureau_amt_credit_sum,
       (x[10] - m[10]) / s[10] AS bureau_amt_credit_sum_overdue
FROM {{applicant_inputs}} a, scaler
