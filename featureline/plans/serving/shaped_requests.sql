WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS document FROM predict_requests
)
SELECT request_id, received_at, caller,
       CASE WHEN route = '/predict' THEN [document]
            WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS records,
       CASE WHEN route NOT IN ('/predict', '/predict/batch') THEN 'unknown_route'
            WHEN document IS NULL THEN 'malformed'
            WHEN records IS NULL OR len(list_filter(records, lambda r: json_type(r) <> 'OBJECT')) > 0
            THEN 'wrong_shape' END AS shape_problem
FROM parsed
