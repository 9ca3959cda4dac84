WITH reached AS (
    SELECT *,
           unnest(generate_series(t + (15_000_000 - t % 15_000_000) % 15_000_000, t + 300_000_000, 15_000_000)) AS step
    FROM {{usable_samples}}
    WHERE metric IN ('nv_inference_request_success', 'nv_inference_request_failure')
)
SELECT replace(metric, 'nv_inference_request_', '') AS panel, instance, le, make_timestamp(step) AS step_ts,
       arg_max(value, t) AS value
FROM reached
GROUP BY ALL
UNION ALL
SELECT 'load_ratio', NULL, le, step_ts, value FROM {{load_ratio_buckets}}
UNION ALL
SELECT if(metric = 'nv_inference_queue_duration_us', 'queue_ms', 'compute_ms'), instance, le, step_ts, ms_per_second
FROM {{stream_counter_rates}}
