SELECT decision_id, d.sk_id_curr, d.event_timestamp, update_id, u.event_timestamp AS feature_ts,
       amt_income_total, amt_credit, amt_annuity, days_birth, days_employed
FROM loan_decisions d
LEFT JOIN application_updates u ON u.sk_id_curr = d.sk_id_curr AND u.event_timestamp <= d.event_timestamp
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY u.event_timestamp DESC, update_id DESC) = 1
