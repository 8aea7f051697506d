WITH
{{_interval_series}},
pairs AS (
    SELECT job_id, efficiency,
        efficiency - lag(efficiency) OVER (PARTITION BY job_id ORDER BY end_time) AS d
    FROM series
),
per_job AS (
    SELECT job_id, count(*)::bigint AS n_steps, avg(efficiency) AS mean_efficiency,
        sqrt(avg(d * d)) AS naive_rmse
    FROM pairs GROUP BY job_id
)
SELECT job_id, n_steps, mean_efficiency, naive_rmse,
    CASE WHEN mean_efficiency <> 0 THEN naive_rmse / mean_efficiency END AS naive_nrmse
FROM per_job
