WITH chosen AS (
    SELECT max(model_version) AS model_version FROM model_versions
)
SELECT least(floor(10 * p.probability), 9)::INTEGER AS prod_band,
       least(floor(10 * n.probability), 9)::INTEGER AS newest_band,
       count(*) AS applicants,
       avg(abs(n.probability - p.probability)) AS mean_abs_change,
       max(abs(n.probability - p.probability)) AS max_abs_change
FROM {{promoted_scores}} p
JOIN {{applicant_scores}} n USING (sk_id_curr)
GROUP BY ALL
