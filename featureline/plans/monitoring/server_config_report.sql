WITH peaks AS (
    SELECT *
    FROM {{sweep_throughput_latency}}
    WHERE throughput IS NOT NULL AND p99_us <= 1500
    QUALIFY row_number() OVER (PARTITION BY max_batch_size, queue_delay_us, instance_count
                               ORDER BY throughput DESC, concurrency) = 1
)
SELECT p.max_batch_size, p.queue_delay_us, p.instance_count,
       (row_number() OVER (ORDER BY p.throughput DESC, p.max_batch_size, p.queue_delay_us, p.instance_count))::INTEGER
           AS config_rank,
       p.concurrency, p.throughput, p.p99_us,
       p.throughput / nullif(d.throughput, 0) - 1 AS throughput_gain,
       p.p99_us / nullif(d.p99_us, 0) - 1 AS p99_change
FROM peaks p
LEFT JOIN peaks d ON (d.max_batch_size, d.queue_delay_us, d.instance_count) = (16, 0, 1)
