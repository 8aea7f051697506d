WITH
{{_full_scaled}},
shifted AS (
    SELECT job_id, end_time, (row_number() OVER s - 1)::INT AS step,
        lag(cpu_rate) OVER s AS cpu_rate_lag1,
        lag(canonical_memory_usage) OVER s AS canonical_memory_usage_lag1,
        lag(assigned_memory_usage) OVER s AS assigned_memory_usage_lag1,
        lag(unmapped_page_cache) OVER s AS unmapped_page_cache_lag1,
        lag(total_page_cache) OVER s AS total_page_cache_lag1,
        lag(maximum_memory_usage) OVER s AS maximum_memory_usage_lag1,
        lag(disk_io_time) OVER s AS disk_io_time_lag1,
        lag(local_disk_space_usage) OVER s AS local_disk_space_usage_lag1,
        lag(maximum_cpu_rate) OVER s AS maximum_cpu_rate_lag1,
        lag(maximum_disk_io_time) OVER s AS maximum_disk_io_time_lag1,
        lag(cycles_per_instruction) OVER s AS cycles_per_instruction_lag1,
        lag(memory_accesses_per_instruction) OVER s AS memory_accesses_per_instruction_lag1,
        lag(cpu_ratio_usage) OVER s AS cpu_ratio_usage_lag1,
        lag(memory_ratio_usage) OVER s AS memory_ratio_usage_lag1,
        lag(disk_ratio_usage) OVER s AS disk_ratio_usage_lag1,
        lag(efficiency) OVER s AS efficiency_lag1,
        efficiency AS label
    FROM full_scaled WINDOW s AS (PARTITION BY job_id ORDER BY end_time)
)
SELECT job_id, end_time, step, CASE WHEN step < 4032 THEN 'train' ELSE 'test' END AS split,
    [coalesce(cpu_rate_lag1, avg(cpu_rate_lag1) OVER j, 0.0), coalesce(canonical_memory_usage_lag1, avg(canonical_memory_usage_lag1) OVER j, 0.0), coalesce(assigned_memory_usage_lag1, avg(assigned_memory_usage_lag1) OVER j, 0.0), coalesce(unmapped_page_cache_lag1, avg(unmapped_page_cache_lag1) OVER j, 0.0), coalesce(total_page_cache_lag1, avg(total_page_cache_lag1) OVER j, 0.0), coalesce(maximum_memory_usage_lag1, avg(maximum_memory_usage_lag1) OVER j, 0.0), coalesce(disk_io_time_lag1, avg(disk_io_time_lag1) OVER j, 0.0), coalesce(local_disk_space_usage_lag1, avg(local_disk_space_usage_lag1) OVER j, 0.0), coalesce(maximum_cpu_rate_lag1, avg(maximum_cpu_rate_lag1) OVER j, 0.0), coalesce(maximum_disk_io_time_lag1, avg(maximum_disk_io_time_lag1) OVER j, 0.0), coalesce(cycles_per_instruction_lag1, avg(cycles_per_instruction_lag1) OVER j, 0.0), coalesce(memory_accesses_per_instruction_lag1, avg(memory_accesses_per_instruction_lag1) OVER j, 0.0), coalesce(cpu_ratio_usage_lag1, avg(cpu_ratio_usage_lag1) OVER j, 0.0), coalesce(memory_ratio_usage_lag1, avg(memory_ratio_usage_lag1) OVER j, 0.0), coalesce(disk_ratio_usage_lag1, avg(disk_ratio_usage_lag1) OVER j, 0.0), coalesce(efficiency_lag1, avg(efficiency_lag1) OVER j, 0.0)] AS features,
    coalesce(label, avg(label) OVER j, 0.0) AS label, label IS NULL AS label_imputed
FROM shifted WINDOW j AS (PARTITION BY job_id)
