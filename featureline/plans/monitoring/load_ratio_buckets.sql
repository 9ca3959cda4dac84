SELECT le, step_ts, sum(increase) AS value
FROM {{counter_increase}}
WHERE metric = 'nv_inference_load_ratio_bucket'
GROUP BY ALL
