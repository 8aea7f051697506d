WITH
{{_enriched_rows}},
cells AS (
    SELECT *, unnest(range(start_time // 300000000, (end_time - 1) // 300000000 + 1)) * 300000000 AS cell_start
    FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time
),
weighted AS (
    SELECT *, (least(end_time, cell_start + 300000000) - greatest(start_time, cell_start)) / 300000000 AS weight
    FROM cells LEFT JOIN first_valid_request USING (job_id)
)
SELECT cell_start, count(DISTINCT (job_id, task_index)) AS n_tasks,
    coalesce(sum(weight * cpu_rate) FILTER (cpu_request IS NOT NULL), 0) AS cpu_used,
    coalesce(sum(weight * cpu_request) FILTER (cpu_rate IS NOT NULL), 0) AS cpu_requested,
    coalesce(sum(weight * canonical_memory_usage) FILTER (memory_request IS NOT NULL), 0) AS memory_used,
    coalesce(sum(weight * memory_request) FILTER (canonical_memory_usage IS NOT NULL), 0) AS memory_requested,
    coalesce(sum(weight * local_disk_space_usage) FILTER (disk_space_request IS NOT NULL), 0) AS disk_used,
    coalesce(sum(weight * disk_space_request) FILTER (local_disk_space_usage IS NOT NULL), 0) AS disk_requested
FROM weighted GROUP BY cell_start
