WITH training AS MATERIALIZED (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM {{training_values}}
), cut_points AS (
    SELECT feature, list(DISTINCT value) AS cuts
    FROM training JOIN range(1, 10) d(k) ON place = (k * n + 9) // 10
    GROUP BY ALL
), expected AS (
    SELECT feature, len(list_filter(cuts, lambda c: c < value)) AS bin, count(*) / any_value(n) AS share
    FROM training JOIN cut_points USING (feature)
    GROUP BY feature, bin
), served AS (
    SELECT log_date, feature, len(list_filter(cuts, lambda c: c < value)) AS bin, count(*) AS n
    FROM {{served_values}} s JOIN cut_points USING (feature)
    GROUP BY log_date, feature, bin
), bins AS (
    SELECT log_date, feature, observed, unnest(range(len(cuts) + 1)) AS bin
    FROM (SELECT log_date, feature, sum(n)::BIGINT AS observed FROM served GROUP BY ALL) days
    JOIN cut_points USING (feature)
), shares AS (
    SELECT log_date, feature, observed, greatest(share, 0.0001) AS p, greatest(n / observed, 0.0001) AS q
    FROM bins
    LEFT JOIN expected USING (feature, bin)
    LEFT JOIN served USING (log_date, feature, bin)
)
SELECT log_date, feature, observed, sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY ALL
