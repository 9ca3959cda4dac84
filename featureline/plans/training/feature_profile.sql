SELECT feature, target, count(*) AS applicants, count(*) - count(present) AS missing,
       count(*) FILTER (present = 0) AS zeros,
       min(present) AS min_value, max(present) AS max_value, avg(present) AS mean_value
FROM {{training_values}}
GROUP BY ALL
