WITH matched AS (
    SELECT decision_id, d.sk_id_curr, feature_ts AS application_ts, b.event_timestamp AS bureau_ts, target,
           list_transform(
               [amt_income_total, amt_credit, amt_annuity, days_birth, days_employed,
                bureau_credit_count, bureau_credit_active_count, bureau_credit_days_enddate_mean,
                bureau_amt_credit_sum, bureau_amt_credit_sum_overdue]::DOUBLE[],
               lambda v: if(v IS NULL OR isnan(v), 0, v)) AS x
    FROM loan_decisions d
    JOIN {{point_in_time_join}} a USING (decision_id)
    LEFT JOIN {{bureau_features_backfill}} b ON b.sk_id_curr = d.sk_id_curr AND b.event_timestamp <= d.event_timestamp
    WHERE d.event_timestamp IS NOT NULL AND target IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY b.event_timestamp DESC) = 1
)
SELECT decision_id, sk_id_curr, application_ts, bureau_ts,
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
       target
FROM matched
