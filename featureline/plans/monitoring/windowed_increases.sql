-- The enclosing statement defines `lengths (window_us, step_us)`.
WITH placed AS (
    SELECT *, unnest(range(t + (step_us - t % step_us) % step_us, t + window_us, step_us)) AS step
    FROM {{usable_samples}} s, lengths
), windows AS (
    SELECT metric, instance, le, step, window_us, count(*) AS n,
           sum(growth) FILTER (epoch_us(previous_ts) > step - window_us) AS delta,
           arg_min(value, t) AS opening, max(t) - min(t) AS span,
           min(t) - (step - window_us) AS to_start, step - max(t) AS to_end
    FROM placed
    GROUP BY metric, instance, le, step, window_us
    HAVING count(*) >= 2
), extended AS (
    SELECT *,
           least(if(10 * to_start * (n - 1) >= 11 * span, span / (n - 1) / 2, to_start),
                 CASE WHEN delta > 0 AND opening >= 0 THEN span * opening / delta END)
           + if(10 * to_end * (n - 1) >= 11 * span, span / (n - 1) / 2, to_end) AS extensions
    FROM windows
)
SELECT metric, instance, le, make_timestamp(step) AS step_ts, n::INTEGER AS sample_count, delta,
       delta * (span + extensions) / span AS increase, increase * 1e6 / window_us AS rate
FROM extended
