WITH runs AS (
    SELECT run_end, lag(run_end) OVER (ORDER BY run_end) AS run_start
    FROM generate_series(TIMESTAMP '2017-04-01', TIMESTAMP '2018-01-01', INTERVAL 3 MONTH) r(run_end)
)
SELECT sk_id_curr, update_id, event_timestamp, amt_income_total, amt_credit, amt_annuity, days_birth, days_employed
FROM application_updates
JOIN runs ON loaded_at <= run_end AND event_timestamp <= run_end
         AND (run_start IS NULL OR event_timestamp >= run_start)
WHERE sk_id_curr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY event_timestamp DESC, update_id DESC) = 1
