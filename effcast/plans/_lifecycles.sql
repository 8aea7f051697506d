states AS (
    SELECT job_id, time, event_type, lag(event_type) OVER w AS before, lead(time) OVER w - time AS length
    FROM job_events WHERE event_type <= 6 WINDOW w AS (PARTITION BY job_id ORDER BY time, event_type)
),
lived AS (
    SELECT job_id, count(*) FILTER (event_type = 1 AND before IS DISTINCT FROM 1) AS n_runs,
        coalesce(sum(length) FILTER (event_type = 0), 0)::BIGINT AS queue_us,
        coalesce(sum(length) FILTER (event_type = 1), 0)::BIGINT AS run_us,
        last(event_type ORDER BY time, event_type) AS latest,
        first(event_type ORDER BY time, event_type) = 0 AND min(time) > 0 AS submitted
    FROM states GROUP BY job_id
),
lifecycles AS (
    SELECT job_id, coalesce(n_runs, 0) AS n_runs, coalesce(queue_us, 0) AS queue_us, coalesce(run_us, 0) AS run_us,
        CASE WHEN latest >= 2 THEN latest END AS outcome, coalesce(submitted AND latest >= 2, false) AS complete
    FROM (SELECT DISTINCT job_id FROM job_events) LEFT JOIN lived USING (job_id)
)
