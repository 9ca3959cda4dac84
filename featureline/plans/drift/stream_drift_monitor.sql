WITH scaler AS (
    SELECT unnest(feature_names) AS feature, unnest(scaler_mean) AS mean, unnest(scaler_scale) AS scale
    FROM model_versions
    WHERE model_version = {{promoted_version}}
), hours AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, feature, count(*) AS observed, avg(value) AS mean_value
    FROM {{served_values}}
    GROUP BY ALL
)
SELECT hours.*, (mean_value - mean) / scale AS shift, observed >= 30 AND abs(shift) > 0.5 AS alert
FROM hours
JOIN scaler USING (feature)
