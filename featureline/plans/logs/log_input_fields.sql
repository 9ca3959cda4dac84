WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY log_date, model_name) AS all_entries FROM {{landed_entries}}
)
SELECT log_date, model_name, f.key AS field_name, count(*) AS entries,
       count(*) FILTER (f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        AND isfinite(try_cast(f.value::VARCHAR AS DOUBLE))) AS finite_values,
       count(*) FILTER (f.type = 'NULL') AS null_values,
       any_value(all_entries) - count(*) AS absent
FROM entries, json_each(inputs) f
GROUP BY ALL
