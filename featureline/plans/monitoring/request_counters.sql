SELECT instance, route, make_timestamp(step) AS step_ts, count(*) AS calls,
       (sum(count(*) FILTER (NOT failed)) OVER so_far)::BIGINT AS success_total,
       (sum(count(*) FILTER (failed)) OVER so_far)::BIGINT AS failure_total
FROM {{distinct_calls}}
GROUP BY instance, route, step
WINDOW so_far AS (PARTITION BY instance, route ORDER BY step)
