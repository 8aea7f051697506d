WITH
{{_enriched_rows}},
owner_row AS (
    SELECT job_id, "user", row_number() OVER (
        PARTITION BY job_id
        ORDER BY time, task_index, cpu_request, memory_request, disk_space_request NULLS LAST,
                 "user" NULLS LAST) AS rn
    FROM task_events
    WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
),
owners AS (SELECT job_id, "user" FROM owner_row WHERE rn = 1),
intervals AS (
    SELECT job_id, end_time, avg(efficiency) AS efficiency FROM enriched GROUP BY job_id, end_time
),
pairs AS (
    SELECT job_id, efficiency,
        efficiency - lag(efficiency) OVER (PARTITION BY job_id ORDER BY end_time) AS d
    FROM intervals
),
per_job AS (
    SELECT job_id, avg(efficiency) AS job_efficiency FROM pairs GROUP BY job_id
),
rows_by_user AS (
    SELECT o."user", count(*)::bigint AS n_rows, avg(e.efficiency) AS mean_efficiency
    FROM enriched e JOIN owners o USING (job_id) GROUP BY o."user"
),
jobs_by_user AS (
    SELECT o."user", count(*)::bigint AS n_jobs, avg(j.job_efficiency) AS mean_job_efficiency
    FROM per_job j JOIN owners o USING (job_id) GROUP BY o."user"
),
errors_by_user AS (
    SELECT o."user", sqrt(avg(p.d * p.d)) AS naive_rmse
    FROM pairs p JOIN owners o USING (job_id) GROUP BY o."user"
)
SELECT j."user", j.n_jobs, r.n_rows, r.mean_efficiency, j.mean_job_efficiency, e.naive_rmse
FROM jobs_by_user j
JOIN rows_by_user r ON r."user" IS NOT DISTINCT FROM j."user"
JOIN errors_by_user e ON e."user" IS NOT DISTINCT FROM j."user"
