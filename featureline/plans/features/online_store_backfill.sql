WITH due AS (
    SELECT *
    FROM application_updates
    WHERE sk_id_curr IS NOT NULL AND event_timestamp <= TIMESTAMP '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY event_timestamp DESC, update_id DESC) = 1
), stored AS (
    SELECT sk_id_curr, update_id AS old_update_id FROM {{materialize_incremental}}
)
SELECT sk_id_curr, if(old_update_id IS NULL, 'insert', 'update') AS change_type, old_update_id,
       update_id AS new_update_id, event_timestamp,
       amt_income_total, amt_credit, amt_annuity, days_birth, days_employed
FROM due
LEFT JOIN stored USING (sk_id_curr)
WHERE old_update_id IS DISTINCT FROM update_id
