WITH keys AS (
    SELECT 'application_train' AS table_name, sk_id_curr FROM application_train
    UNION ALL SELECT 'application_test', sk_id_curr FROM application_test
    UNION ALL SELECT 'bureau', sk_id_curr FROM bureau
), per_key AS (
    SELECT table_name, sk_id_curr, count(*) AS n FROM keys GROUP BY ALL
), matched AS (
    SELECT *, EXISTS (FROM per_key o WHERE o.sk_id_curr = k.sk_id_curr
                      AND (o.table_name = 'bureau') <> (k.table_name = 'bureau')) AS has_counterpart
    FROM per_key k
), whole_rows AS (
    SELECT 'application_train' AS table_name, count(*) AS different FROM (SELECT DISTINCT * FROM application_train)
    UNION ALL SELECT 'application_test', count(*) FROM (SELECT DISTINCT * FROM application_test)
    UNION ALL SELECT 'bureau', count(*) FROM (SELECT DISTINCT * FROM bureau)
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (sk_id_curr IS NULL), 0)::BIGINT AS null_key_rows,
       count(sk_id_curr) AS distinct_keys,
       (coalesce(sum(n), 0) - different)::BIGINT AS repeated_rows,
       coalesce(max(n) FILTER (sk_id_curr IS NOT NULL), 0) AS max_rows_per_key,
       count(sk_id_curr) FILTER (NOT has_counterpart) AS unmatched_keys
FROM whole_rows
LEFT JOIN matched USING (table_name)
GROUP BY table_name, different
