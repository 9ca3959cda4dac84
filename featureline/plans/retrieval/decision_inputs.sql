SELECT decision_id, event_timestamp, target,
       list_transform(
           [amt_income_total, amt_credit, amt_annuity, days_birth, days_employed,
            bureau_credit_count, bureau_credit_active_count, bureau_credit_days_enddate_mean,
            bureau_amt_credit_sum, bureau_amt_credit_sum_overdue]::DOUBLE[],
           lambda v: if(v IS NULL OR isnan(v), 0, v)) AS x
FROM {{historical_features}}
