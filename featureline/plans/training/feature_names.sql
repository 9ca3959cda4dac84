SELECT *
FROM (VALUES (1, 'amt_income_total', 'AMT_INCOME_TOTAL'),
             (2, 'amt_credit', 'AMT_CREDIT'),
             (3, 'amt_annuity', 'AMT_ANNUITY'),
             (4, 'days_birth', 'DAYS_BIRTH'),
             (5, 'days_employed', 'DAYS_EMPLOYED'),
             (6, 'bureau_credit_count', 'bureau_credit_count'),
             (7, 'bureau_credit_active_count', 'bureau_credit_active_count'),
             (8, 'bureau_credit_days_enddate_mean', 'bureau_credit_days_enddate_mean'),
             (9, 'bureau_amt_credit_sum', 'bureau_amt_credit_sum'),
             (10, 'bureau_amt_credit_sum_overdue', 'bureau_amt_credit_sum_overdue')) names(place, feature, json_name)
