WITH lengths AS (SELECT 300_000_000 AS window_us, 60_000_000 AS step_us)
SELECT instance, step_ts,
       max(increase) FILTER (metric = 'nv_inference_request_success') AS successes,
       max(increase) FILTER (metric = 'nv_inference_request_failure') AS failures,
       failures / nullif(successes + failures, 0) AS failure_share,
       max(increase) FILTER (metric = 'nv_inference_queue_duration_us') / nullif(successes, 0) / 1000
           AS queue_ms_per_request,
       max(increase) FILTER (metric = 'nv_inference_compute_duration_us') / nullif(successes, 0) / 1000
           AS compute_ms_per_request
FROM {{windowed_increases}}
WHERE le IS NULL
GROUP BY instance, step_ts
HAVING successes IS NOT NULL
