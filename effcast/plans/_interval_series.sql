{{_enriched_rows}},
series AS (
    SELECT job_id, end_time, count(*) AS n_rows,
        avg(cpu_rate) AS cpu_rate, avg(canonical_memory_usage) AS canonical_memory_usage,
        avg(assigned_memory_usage) AS assigned_memory_usage, avg(unmapped_page_cache) AS unmapped_page_cache,
        avg(total_page_cache) AS total_page_cache, avg(maximum_memory_usage) AS maximum_memory_usage,
        avg(disk_io_time) AS disk_io_time, avg(local_disk_space_usage) AS local_disk_space_usage,
        avg(maximum_cpu_rate) AS maximum_cpu_rate, avg(maximum_disk_io_time) AS maximum_disk_io_time,
        avg(cycles_per_instruction) AS cycles_per_instruction,
        avg(memory_accesses_per_instruction) AS memory_accesses_per_instruction,
        avg(cpu_ratio_usage) AS cpu_ratio_usage, avg(memory_ratio_usage) AS memory_ratio_usage,
        avg(disk_ratio_usage) AS disk_ratio_usage, avg(efficiency) AS efficiency
    FROM enriched GROUP BY job_id, end_time
),
indexed AS (
    SELECT *, (row_number() OVER (PARTITION BY job_id ORDER BY end_time) - 1)::int AS step,
        (count(*) OVER (PARTITION BY job_id))::int AS n_steps
    FROM series
)
