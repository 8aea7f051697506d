WITH
{{_enriched_rows}},
tasks AS (SELECT job_id, end_time, task_index, avg(efficiency) AS value FROM enriched GROUP BY ALL),
means AS (SELECT *, avg(value) OVER (PARTITION BY job_id, end_time) AS mean FROM tasks)
SELECT job_id, end_time, count(value) AS n_tasks, any_value(mean) AS mean_efficiency,
    quantile_cont(value, 0.95) - quantile_cont(value, 0.5) AS spread,
    count(*) FILTER (value < mean / 2) / nullif(count(value), 0) AS idle_share
FROM means GROUP BY job_id, end_time
