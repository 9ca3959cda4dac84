SELECT log_date, model_name, count(*) AS predictions,
       count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(*) FILTER (prediction_prob NOT BETWEEN 0 AND 1) AS invalid_scores,
       avg(prediction_prob) FILTER (prediction_prob BETWEEN 0 AND 1) AS mean_probability,
       max(prediction_prob) FILTER (prediction_prob BETWEEN 0 AND 1) AS max_probability,
       max(epoch_us(arrived_at) - epoch_us(logged_at)) / 1e6 AS max_delay_seconds,
       count(*) FILTER (arrived_at::DATE > log_date) AS late_predictions
FROM {{landed_entries}}
GROUP BY ALL
