WITH
{{_interval_series}},
{{_lifecycles}},
programs AS (
    SELECT job_id, min(logical_job_name) AS program FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY job_id
),
efficiencies AS (SELECT job_id, avg(efficiency) AS mean_efficiency FROM series GROUP BY job_id),
used AS (
    SELECT program, quantile_cont(cpu_rate, 0.95) AS cpu_q95, quantile_cont(canonical_memory_usage, 0.95) AS memory_q95
    FROM task_usage JOIN programs USING (job_id) GROUP BY program
)
SELECT program, count(*) AS n_jobs, count(*) FILTER (outcome = 4) AS n_finished,
    avg(queue_us) FILTER (complete) AS mean_queue_us, avg(run_us) FILTER (complete) AS mean_run_us,
    avg(mean_efficiency) AS mean_efficiency, any_value(cpu_q95) AS cpu_q95, any_value(memory_q95) AS memory_q95
FROM programs JOIN lifecycles USING (job_id) LEFT JOIN efficiencies USING (job_id) LEFT JOIN used USING (program)
GROUP BY program
