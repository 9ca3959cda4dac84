SELECT sk_id_curr, update_id, event_timestamp, amt_income_total, amt_credit, amt_annuity, days_birth, days_employed
FROM application_updates
WHERE sk_id_curr IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY event_timestamp DESC, update_id DESC) = 1
