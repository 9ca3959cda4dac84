WITH checked AS (
    SELECT *, coalesce(shape_problem, CASE WHEN request_id IN (
                  SELECT request_id FROM {{request_fields}} WHERE problem IS NOT NULL) THEN 'bad_field' END) AS reason
    FROM {{shaped_requests}}
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN shape_problem IS NULL THEN len(records)::INTEGER END AS record_count
FROM checked
