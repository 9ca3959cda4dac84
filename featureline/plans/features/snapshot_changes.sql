WITH snapshots AS (
    SELECT side, sk_id_curr, [amt_income_total, amt_credit, amt_annuity, days_birth, days_employed]::DOUBLE[] AS x
    FROM application_updates
    JOIN (VALUES ('old', TIMESTAMP '2017-07-01'), ('new', TIMESTAMP '2018-01-01')) s(side, taken_at)
      ON event_timestamp <= taken_at
    WHERE sk_id_curr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, sk_id_curr ORDER BY event_timestamp DESC, update_id DESC) = 1
)
SELECT n.sk_id_curr, feature, if(o.x IS NULL, 'added', 'changed') AS change_type,
       o.x[place] AS old_value, n.x[place] AS new_value
FROM snapshots n
LEFT JOIN snapshots o ON o.sk_id_curr = n.sk_id_curr AND o.side = 'old'
JOIN {{feature_names}} ON place <= 5
WHERE n.side = 'new' AND (o.x IS NULL OR o.x[place] IS DISTINCT FROM n.x[place])
