SELECT instance, make_timestamp(step + 15_000_000 * later) AS step_ts, count(*) AS calls,
       count(*) FILTER (failed) AS failures,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms,
       max(latency_ms) FILTER (isfinite(latency_ms)) AS max_latency_ms
FROM {{distinct_calls}} c, range(4) w(later)
GROUP BY ALL
