SELECT DISTINCT *, status IS NULL OR status NOT BETWEEN 200 AND 399 AS failed,
       epoch_us(ts) + (15_000_000 - epoch_us(ts) % 15_000_000) % 15_000_000 AS step
FROM request_timings
