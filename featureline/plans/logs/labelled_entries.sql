SELECT e.*, outcome_id, target, reported_at
FROM (FROM {{landed_entries}}
      QUALIFY row_number() OVER (PARTITION BY message_id, pos ORDER BY arrived_at, delivery_id) = 1) e
LEFT JOIN (FROM prediction_outcomes
           WHERE target IN (0, 1)
           QUALIFY row_number() OVER (PARTITION BY message_id, pos ORDER BY reported_at DESC, outcome_id DESC) = 1) o
    USING (message_id, pos)
