SELECT sk_id_curr,
       event_timestamp,
       count(sk_id_bureau) AS bureau_credit_count,
       count(*) FILTER (credit_active = 'Active') AS bureau_credit_active_count,
       avg(days_credit_enddate) AS bureau_credit_days_enddate_mean,
       sum(amt_credit_sum) AS bureau_amt_credit_sum,
       sum(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue
FROM bureau
JOIN generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 MONTH) m(event_timestamp)
  ON reported_at <= event_timestamp
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, event_timestamp
