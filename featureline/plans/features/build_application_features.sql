SELECT sk_id_curr, amt_income_total, amt_credit, amt_annuity, days_birth, days_employed,
       TIMESTAMP '2018-01-01' AS event_timestamp
FROM (FROM application_train UNION ALL BY NAME FROM application_test)
