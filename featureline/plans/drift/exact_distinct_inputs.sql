WITH logged AS MATERIALIZED (
    SELECT log_date, x FROM {{landed_entries}}
)
SELECT d.log_date, count(*) FILTER (l.log_date = d.log_date) AS predictions,
       count(DISTINCT x) FILTER (l.log_date = d.log_date) AS distinct_inputs,
       count(DISTINCT x) AS distinct_inputs_to_date
FROM (SELECT DISTINCT log_date FROM logged) d
JOIN logged l ON l.log_date <= d.log_date
GROUP BY ALL
