WITH raised AS (
    SELECT step_ts, le, max(value) OVER (PARTITION BY step_ts ORDER BY le) AS value
    FROM {{load_ratio_buckets}}
    WHERE le > 0 AND NOT isnan(le)
), histograms AS (
    SELECT step_ts, [0] || list(le ORDER BY le) AS bounds, [0] || list(value ORDER BY le) AS counts, max(value) AS total
    FROM raised
    GROUP BY step_ts
    HAVING isinf(max(le)) AND isfinite(min(le)) AND max(value) > 0
), quantiles AS (
    SELECT *, len(list_filter(counts, lambda c: c < q * total * (1 - 1e-9))) AS i,
           if(isinf(bounds[i + 1]), bounds[i],
              bounds[i] + (bounds[i + 1] - bounds[i]) * (q * total - counts[i]) / (counts[i + 1] - counts[i])) AS ratio
    FROM histograms, (VALUES (0.5::DOUBLE), (0.95::DOUBLE)) wanted(q)
)
SELECT step_ts, total, arg_min(ratio, q) AS p50, arg_max(ratio, q) AS p95
FROM quantiles
GROUP BY ALL
