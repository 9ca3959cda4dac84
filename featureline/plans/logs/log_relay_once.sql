SELECT message_id, delivery_id, arrived_at, body
FROM log_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, delivery_id) = 1
