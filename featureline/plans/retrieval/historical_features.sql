WITH history AS (
    SELECT decision_id,
           count(sk_id_bureau) AS bureau_credit_count,
           count(*) FILTER (credit_active = 'Active') AS bureau_credit_active_count,
           avg(days_credit_enddate ORDER BY days_credit_enddate) AS bureau_credit_days_enddate_mean,
           sum(amt_credit_sum ORDER BY amt_credit_sum) AS bureau_amt_credit_sum,
           sum(amt_credit_sum_overdue ORDER BY amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue
    FROM loan_decisions d
    JOIN bureau b ON b.sk_id_curr = d.sk_id_curr AND reported_at <= event_timestamp
    GROUP BY decision_id
)
SELECT a.* EXCLUDE (update_id, feature_ts), h.* EXCLUDE (decision_id), target
FROM {{point_in_time_join}} a
JOIN loan_decisions d ON d.decision_id = a.decision_id
LEFT JOIN history h ON h.decision_id = a.decision_id
