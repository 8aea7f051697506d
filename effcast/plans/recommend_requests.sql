WITH
{{_enriched_rows}},
steps AS (
    SELECT job_id, end_time, row_number() OVER (PARTITION BY job_id ORDER BY end_time) - 1 AS step,
        count(*) OVER (PARTITION BY job_id) AS n
    FROM (SELECT DISTINCT job_id, end_time FROM task_usage)
),
uses AS (
    SELECT u.job_id, s.step < floor(s.n::DOUBLE * 0.7::DOUBLE) AS train, r.resource,
        CASE r.resource WHEN 'cpu' THEN cpu_rate WHEN 'memory' THEN canonical_memory_usage ELSE local_disk_space_usage END AS use
    FROM task_usage u JOIN steps s USING (job_id, end_time), (VALUES ('cpu'), ('memory'), ('disk')) r(resource)
),
recommended AS (
    SELECT job_id, resource, quantile_cont(use, 0.95) FILTER (train) AS recommended FROM uses GROUP BY ALL
)
SELECT job_id, resource,
    any_value(CASE resource WHEN 'cpu' THEN cpu_request WHEN 'memory' THEN memory_request ELSE disk_space_request END) AS request,
    any_value(recommended) AS recommended,
    count(use) FILTER (NOT train) AS n_test,
    CASE WHEN any_value(recommended) IS NOT NULL THEN count(*) FILTER (NOT train AND use > recommended) END AS n_exceeded,
    avg(use) FILTER (NOT train) AS mean_used
FROM uses JOIN recommended USING (job_id, resource) LEFT JOIN first_valid_request USING (job_id)
GROUP BY job_id, resource
