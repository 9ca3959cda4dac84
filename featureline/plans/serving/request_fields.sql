WITH records AS (
    SELECT request_id, received_at, caller, unnest(records) AS record, unnest(range(len(records)))::INTEGER AS pos
    FROM {{shaped_requests}}
    WHERE shape_problem IS NULL
), sent AS (
    SELECT * EXCLUDE (record), json_type(record, '$.' || json_name) AS kind,
           trim(json_extract_string(record, '$.' || json_name), ' ') AS spelled
    FROM records, {{feature_names}} f
)
SELECT request_id, received_at, caller, pos, feature, place, try_cast(spelled AS DOUBLE) AS value,
       CASE WHEN kind IS NULL THEN 'missing'
            WHEN kind = 'NULL' THEN 'null'
            WHEN regexp_full_match(spelled, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(value) THEN NULL
            ELSE 'invalid' END AS problem
FROM sent
