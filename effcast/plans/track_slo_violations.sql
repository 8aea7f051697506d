WITH
{{_interval_series}},
runs AS (
    SELECT job_id, end_time, efficiency, max(end_time) OVER (PARTITION BY job_id) AS latest,
        count(*) FILTER (efficiency >= 0.2) OVER (PARTITION BY job_id ORDER BY end_time) AS run
    FROM series WHERE efficiency IS NOT NULL
)
SELECT job_id, min(end_time) AS first_end_time, max(end_time) AS last_end_time, count(*) AS n_steps,
    avg(efficiency) AS mean_efficiency, max(end_time) = any_value(latest) AS ongoing
FROM runs WHERE efficiency < 0.2 GROUP BY job_id, run
