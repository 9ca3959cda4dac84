WITH matched AS (
    SELECT *, CASE WHEN feature_ts >= event_timestamp - INTERVAL 90 DAY THEN 'fresh'
                   WHEN feature_ts IS NOT NULL THEN 'expired'
                   ELSE 'absent' END AS match_status
    FROM {{point_in_time_join}}
)
SELECT m.decision_id, m.match_status, f.* EXCLUDE (decision_id, sk_id_curr, event_timestamp, match_status)
FROM matched m
LEFT JOIN matched f ON f.decision_id = m.decision_id AND f.match_status = 'fresh'
