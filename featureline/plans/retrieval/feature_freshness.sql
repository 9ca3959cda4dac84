WITH feature_times AS (
    SELECT 'application' AS view_name, sk_id_curr, event_timestamp AS feature_ts FROM application_updates
    UNION ALL SELECT 'bureau', sk_id_curr, reported_at FROM bureau
), ages AS (
    SELECT decision_id, event_timestamp, v.view_name,
           (epoch_us(event_timestamp) - epoch_us(max(feature_ts))) / 86400e6 AS age
    FROM loan_decisions d
    JOIN (VALUES ('application'), ('bureau')) v(view_name) ON event_timestamp IS NOT NULL
    LEFT JOIN feature_times f
      ON f.view_name = v.view_name AND f.sk_id_curr = d.sk_id_curr AND feature_ts <= event_timestamp
    GROUP BY decision_id, event_timestamp, v.view_name
)
SELECT date_trunc('month', event_timestamp)::DATE AS month_start, view_name, count(*) AS decisions,
       count(age) AS matched, avg(age) AS mean_age_days, max(age) AS max_age_days
FROM ages
GROUP BY ALL
