WITH runs AS (
    SELECT max_batch_size, queue_delay_us, instance_count, concurrency, run_id,
           max(epoch_us(sent_at) + latency_us) - min(epoch_us(sent_at)) AS duration
    FROM sweep_timings
    WHERE latency_us >= 0
    GROUP BY ALL
), busy AS (
    SELECT max_batch_size, queue_delay_us, instance_count, concurrency, sum(duration) / 1e6 AS seconds
    FROM runs
    GROUP BY ALL
)
SELECT max_batch_size, queue_delay_us, instance_count, concurrency,
       count(*) FILTER (latency_us >= 0) AS inferences,
       count(*) - inferences AS failures,
       coalesce(seconds, 0) AS busy_seconds,
       inferences / nullif(seconds, 0) AS throughput,
       avg(latency_us) FILTER (latency_us >= 0) AS mean_us,
       quantile_cont(latency_us::DOUBLE, 0.99) FILTER (latency_us >= 0) AS p99_us
FROM sweep_timings
LEFT JOIN busy USING (max_batch_size, queue_delay_us, instance_count, concurrency)
GROUP BY max_batch_size, queue_delay_us, instance_count, concurrency, seconds
