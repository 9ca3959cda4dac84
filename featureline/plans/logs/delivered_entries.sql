WITH lists AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS entries
    FROM log_messages
    WHERE json_type(try_cast(body AS JSON)) = 'ARRAY'
), listed AS (
    SELECT delivery_id, message_id, arrived_at, unnest(entries) AS entry, unnest(range(len(entries)))::INTEGER AS pos
    FROM lists
)
SELECT *,
       coalesce(json_type(entry, '$.inputs') = 'OBJECT'
                AND json_type(entry, '$.prediction_prob') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(entry, '$.model_name') = 'VARCHAR'
                AND json_type(entry, '$.timestamp') = 'VARCHAR', false) AS is_complete,
       CASE WHEN regexp_full_match(entry ->> '$.timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(entry ->> '$.timestamp' AS TIMESTAMP) END AS logged_at
FROM listed
