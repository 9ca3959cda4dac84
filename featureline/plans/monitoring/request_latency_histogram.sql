SELECT instance, route, make_timestamp(step) AS step_ts, le,
       (sum(count(*) FILTER (latency_ms <= le)) OVER so_far)::BIGINT AS calls_total
FROM {{distinct_calls}} c, unnest([5, 10, 25, 100, 500, 1000, 'Infinity'::DOUBLE]) bounds(le)
WHERE isfinite(latency_ms)
GROUP BY instance, route, step, le
WINDOW so_far AS (PARTITION BY instance, route, le ORDER BY step)
