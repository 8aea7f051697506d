first_valid_request AS (
    SELECT job_id, cpu_request, memory_request, disk_space_request
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id
            ORDER BY time, task_index, cpu_request, memory_request, disk_space_request NULLS LAST) AS rn
        FROM task_events
        WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL)
    WHERE rn = 1
),
ratios AS (
    SELECT u.*,
        CASE WHEN r.cpu_request <> 0 THEN u.cpu_rate / r.cpu_request END AS cpu_ratio_usage,
        CASE WHEN r.memory_request <> 0 THEN u.canonical_memory_usage / r.memory_request END AS memory_ratio_usage,
        CASE WHEN r.disk_space_request <> 0 THEN u.local_disk_space_usage / r.disk_space_request END AS disk_ratio_usage
    FROM task_usage u LEFT JOIN first_valid_request r USING (job_id)
),
enriched_all AS (
    SELECT *,
        (coalesce(cpu_ratio_usage, 0) + coalesce(memory_ratio_usage, 0) + coalesce(disk_ratio_usage, 0))
        / nullif((cpu_ratio_usage IS NOT NULL)::int + (memory_ratio_usage IS NOT NULL)::int
                 + (disk_ratio_usage IS NOT NULL)::int, 0) AS efficiency
    FROM ratios
),
enriched AS (
    SELECT * FROM enriched_all
)
