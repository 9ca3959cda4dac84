SELECT caller, feature, problem, count(*) AS errors, count(DISTINCT request_id) AS requests,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {{request_fields}}
WHERE problem IS NOT NULL
GROUP BY ALL
