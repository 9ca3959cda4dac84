WITH scores AS MATERIALIZED (
    SELECT log_date, model_name, least(floor(10 * prediction_prob), 9) AS bin
    FROM {{landed_entries}}
    WHERE prediction_prob BETWEEN 0 AND 1
), shares AS (
    SELECT d.log_date, d.model_name, d.bin,
           count(*) FILTER (s.log_date = d.log_date) AS observed,
           count(*) FILTER (s.log_date < d.log_date) AS baseline_count,
           greatest(count(*) FILTER (s.log_date = d.log_date AND s.bin = d.bin) / observed, 0.0001) AS q,
           greatest(count(*) FILTER (s.log_date < d.log_date AND s.bin = d.bin) / nullif(baseline_count, 0),
                    0.0001) AS p
    FROM (SELECT DISTINCT log_date, model_name, unnest(range(10)) AS bin FROM scores) d
    JOIN scores s ON s.model_name = d.model_name AND s.log_date BETWEEN d.log_date - 7 AND d.log_date
    GROUP BY d.log_date, d.model_name, d.bin
)
SELECT log_date, model_name, observed, baseline_count, sum((q - p) * ln(q / p)) FILTER (baseline_count > 0) AS psi
FROM shares
GROUP BY ALL
