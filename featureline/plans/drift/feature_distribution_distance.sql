WITH pooled AS (
    SELECT feature, value, value AS trained, NULL AS served FROM {{training_values}}
    UNION ALL
    SELECT feature, value, NULL, value FROM {{served_values}}
), shares AS (
    SELECT *, count(trained) OVER so_far / nullif(count(trained) OVER whole, 0)
              - count(served) OVER so_far / nullif(count(served) OVER whole, 0) AS difference
    FROM pooled
    WINDOW so_far AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
SELECT feature, count(trained) AS training_count, count(served) AS served_count,
       avg(trained) AS training_mean, avg(served) AS served_mean, max(abs(difference)) AS distance
FROM {{feature_names}} f
LEFT JOIN shares USING (feature)
GROUP BY ALL
