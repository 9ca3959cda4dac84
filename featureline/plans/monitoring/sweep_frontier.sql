WITH measured AS (
    SELECT max_batch_size, queue_delay_us, instance_count, concurrency, throughput, p99_us
    FROM {{sweep_throughput_latency}}
    WHERE throughput IS NOT NULL
)
SELECT *
FROM measured m
WHERE NOT EXISTS (FROM measured o WHERE o.throughput >= m.throughput AND o.p99_us <= m.p99_us
                  AND (o.throughput > m.throughput OR o.p99_us < m.p99_us))
