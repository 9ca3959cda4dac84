SELECT sk_id_curr,
       event_timestamp,
       amt_income_total::FLOAT AS amt_income_total,
       amt_credit::FLOAT AS amt_credit,
       amt_annuity::FLOAT AS amt_annuity,
       days_birth,
       days_employed
FROM application_updates
WHERE event_timestamp BETWEEN TIMESTAMP '2017-04-01' AND TIMESTAMP '2017-10-01'
