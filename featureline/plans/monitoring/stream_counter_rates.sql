WITH lengths AS (SELECT 30_000_000 AS window_us, 15_000_000 AS step_us)
SELECT metric, instance, le, step_ts, increase / 30 / 1000 AS ms_per_second
FROM {{windowed_increases}}
WHERE metric IN ('nv_inference_queue_duration_us', 'nv_inference_compute_duration_us')
