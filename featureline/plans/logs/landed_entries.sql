SELECT delivery_id, message_id, arrived_at, pos, logged_at, logged_at::DATE AS log_date,
       entry ->> '$.model_name' AS model_name,
       try_cast(entry ->> '$.prediction_prob' AS DOUBLE) AS prediction_prob,
       json_extract(entry, '$.inputs') AS inputs,
       list_transform(paths, lambda p: CASE WHEN json_type(entry, p) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                            THEN try_cast(json_extract_string(entry, p) AS DOUBLE) END) AS x
FROM {{delivered_entries}} e, (SELECT list('$.inputs.' || json_name ORDER BY place) AS paths FROM {{feature_names}}) f
WHERE delivery_id NOT IN (SELECT delivery_id FROM {{log_quarantine}})
