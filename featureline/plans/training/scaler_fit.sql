SELECT feature, place - 1 AS pos, count(value) AS row_count, avg(value) AS mean_value,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM {{feature_names}} f
LEFT JOIN {{training_values}} v USING (feature, place)
GROUP BY feature, place
