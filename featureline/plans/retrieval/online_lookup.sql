SELECT decision_id, d.sk_id_curr,
       a.sk_id_curr IS NOT NULL AS application_found, a.* EXCLUDE (sk_id_curr, event_timestamp),
       b.sk_id_curr IS NOT NULL AS bureau_found, b.* EXCLUDE (sk_id_curr, event_timestamp)
FROM loan_decisions d
LEFT JOIN {{stream_online_features}} a ON a.sk_id_curr = d.sk_id_curr
LEFT JOIN {{build_bureau_features}} b ON b.sk_id_curr = d.sk_id_curr
