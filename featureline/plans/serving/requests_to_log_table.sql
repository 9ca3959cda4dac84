SELECT request_id, pos, received_at AS logged_at, model_name, model_version, probability AS prediction_prob,
       r.* EXCLUDE (request_id, pos, received_at, caller),
       year(received_at)::INTEGER AS year, month(received_at)::INTEGER AS month, day(received_at)::INTEGER AS day
FROM {{request_records}} r
JOIN {{serve_prediction_requests}} s USING (request_id, pos)
JOIN model_versions USING (model_version)
