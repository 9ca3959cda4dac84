WITH verdicts AS (
    SELECT delivery_id, bool_and(is_complete) AS complete, bool_and(logged_at IS NOT NULL) AS timed
    FROM {{delivered_entries}}
    GROUP BY ALL
)
SELECT delivery_id, message_id,
       CASE WHEN try_cast(body AS JSON) IS NULL THEN 'malformed'
            WHEN json_type(try_cast(body AS JSON)) <> 'ARRAY' THEN 'not_a_list'
            WHEN NOT complete THEN 'bad_entry'
            WHEN NOT timed THEN 'bad_time' END AS reason,
       body
FROM log_messages
LEFT JOIN verdicts USING (delivery_id)
WHERE reason IS NOT NULL
