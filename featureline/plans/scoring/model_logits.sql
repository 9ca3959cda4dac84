-- The forward pass over `to_score (row_id, model_version, x)`, which the enclosing statement defines.
WITH scaled AS (
    SELECT row_id, model_version, list((x[place] - mean) / scale ORDER BY input) AS z
    FROM to_score
    JOIN (SELECT model_version, unnest(feature_names) AS feature, unnest(scaler_mean) AS mean,
                 unnest(scaler_scale) AS scale, unnest(range(10)) AS input
          FROM model_versions) inputs USING (model_version)
    JOIN {{feature_names}} f USING (feature)
    GROUP BY ALL
), first_layer AS (
    SELECT row_id, model_version, list(greatest(0, list_dot_product(w, z) + b) ORDER BY unit) AS h
    FROM scaled
    JOIN (SELECT model_version, unit, w1[10 * unit + 1 : 10 * unit + 10] AS w, b1[unit + 1] AS b
          FROM model_versions, range(128) u(unit)) units USING (model_version)
    GROUP BY ALL
)
SELECT row_id, model_version,
       sum(v * greatest(0, list_dot_product(w, h) + b) ORDER BY unit) + any_value(b3) AS logit,
       1 / (1 + exp(-logit)) AS probability,
       greatest(logit, 0) + ln(1 + exp(-abs(logit))) AS softplus
FROM first_layer
JOIN (SELECT model_version, unit, w2[128 * unit + 1 : 128 * unit + 128] AS w, b2[unit + 1] AS b, w3[unit + 1] AS v, b3
      FROM model_versions, range(64) u(unit)) units USING (model_version)
GROUP BY row_id, model_version
