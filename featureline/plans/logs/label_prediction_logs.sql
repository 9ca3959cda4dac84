SELECT message_id, pos, delivery_id, logged_at, model_name, prediction_prob,
       x[1] AS amt_income_total,
       x[2] AS amt_credit,
       x[3] AS amt_annuity,
       x[4] AS days_birth,
       x[5] AS days_employed,
       x[6] AS bureau_credit_count,
       x[7] AS bureau_credit_active_count,
       x[8] AS bureau_credit_days_enddate_mean,
       x[9] AS bureau_amt_credit_sum,
       x[10] AS bureau_amt_credit_sum_overdue,
       outcome_id, target, reported_at
FROM {{labelled_entries}}
