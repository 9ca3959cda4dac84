WITH to_score AS (
    SELECT {'request': request_id, 'pos': pos} AS row_id, {{promoted_version}} AS model_version, x
    FROM {{request_vectors}}
)
SELECT request_id, row_id.pos, accepted, probability, model_version
FROM {{validate_requests}} r
LEFT JOIN {{model_logits}} s ON row_id.request = request_id
