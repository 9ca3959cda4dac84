WITH matches AS (
    SELECT side, decision_id, d.sk_id_curr, update_id,
           list_transform([amt_income_total, amt_credit, amt_annuity, days_birth, days_employed]::DOUBLE[],
                          lambda v: if(v IS NULL OR isnan(v), 0, v)) AS x
    FROM loan_decisions d
    JOIN application_updates u ON u.sk_id_curr = d.sk_id_curr AND u.event_timestamp <= d.event_timestamp
    JOIN (VALUES ('offline'), ('online')) s(side) ON side = 'offline' OR loaded_at <= d.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY side, decision_id ORDER BY u.event_timestamp DESC, update_id DESC) = 1
)
SELECT a.decision_id, a.sk_id_curr, a.update_id AS offline_update_id, b.update_id AS online_update_id,
       len(list_filter(range(1, 6), lambda i: a.x[i] <> coalesce(b.x[i], 0)))::INTEGER AS differing_features
FROM matches a
LEFT JOIN matches b ON b.decision_id = a.decision_id AND b.side = 'online'
WHERE a.side = 'offline' AND a.update_id IS DISTINCT FROM b.update_id
