SELECT metric, instance, le, date_trunc('hour', ts) AS hour_start, count(*) AS sample_count,
       arg_max(value, ts) AS closing_value, coalesce(sum(growth), 0) AS growth,
       count(*) FILTER (value < previous_value) AS resets
FROM {{usable_samples}}
GROUP BY ALL
