SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_credit_count,
       count(*) FILTER (credit_active = 'Active') AS bureau_credit_active_count,
       avg(days_credit_enddate) AS bureau_credit_days_enddate_mean,
       sum(amt_credit_sum) AS bureau_amt_credit_sum,
       sum(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue,
       TIMESTAMP '2018-01-01' AS event_timestamp
FROM bureau
GROUP BY sk_id_curr
