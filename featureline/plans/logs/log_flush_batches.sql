WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT delivery_id, worker, arrived_at,
           row_number() OVER (PARTITION BY worker ORDER BY arrived_at, delivery_id) AS n
    FROM log_messages
    WHERE try_cast(body AS JSON) IS NOT NULL
), walk AS (
    SELECT *, 0::BIGINT AS batch_number, 0 AS batch_pos, arrived_at AS clock, NULL::VARCHAR AS closed_by
    FROM arrivals
    WHERE n = 1
    UNION ALL
    SELECT a.*,
           batch_number + (w.closed_by IS NOT NULL)::INTEGER,
           if(w.closed_by IS NULL, batch_pos + 1, 0) AS next_pos,
           if(w.closed_by IS NULL, clock, w.arrived_at) AS next_clock,
           CASE WHEN next_pos = 49 THEN 'count' WHEN a.arrived_at >= next_clock + INTERVAL 10 SECOND THEN 'time' END
    FROM walk w
    JOIN arrivals a ON a.worker = w.worker AND a.n = w.n + 1
)
SELECT delivery_id, worker, batch_number, batch_pos, closed_by FROM walk
