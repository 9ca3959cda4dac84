SELECT request_id, pos, received_at, caller, list(value ORDER BY place) AS x
FROM {{request_fields}}
WHERE request_id IN (SELECT request_id FROM {{validate_requests}} WHERE accepted)
GROUP BY ALL
