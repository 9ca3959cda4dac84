SELECT *, epoch_us(ts) AS t, lag(ts) OVER series AS previous_ts, lag(value) OVER series AS previous_value,
       if(value < previous_value, value, value - previous_value) AS growth
FROM (SELECT metric, instance, le, ts, max(value) AS value FROM metric_samples WHERE isfinite(value) GROUP BY ALL)
WINDOW series AS (PARTITION BY metric, instance, le ORDER BY ts)
