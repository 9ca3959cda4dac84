SELECT metric, instance, le, ts, previous_ts, value, previous_value,
       ts > previous_ts + INTERVAL 60 SECOND AS is_gap, value < previous_value AS is_reset
FROM {{usable_samples}}
WHERE is_gap OR is_reset
