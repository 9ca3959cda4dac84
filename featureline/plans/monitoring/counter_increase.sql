WITH lengths AS (SELECT 60_000_000 AS window_us, 15_000_000 AS step_us)
SELECT * FROM {{windowed_increases}}
