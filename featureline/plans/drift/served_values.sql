SELECT logged_at, log_date, feature, x[place] AS value
FROM {{landed_entries}} e
JOIN {{feature_names}} f ON isfinite(x[place])
