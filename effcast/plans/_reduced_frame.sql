{{_interval_series}},
frame AS (
    SELECT job_id, end_time,
        lag(assigned_memory_usage) OVER s AS assigned_memory_usage_lag1,
        lag(unmapped_page_cache) OVER s AS unmapped_page_cache_lag1,
        lag(maximum_memory_usage) OVER s AS maximum_memory_usage_lag1,
        lag(disk_io_time) OVER s AS disk_io_time_lag1,
        lag(local_disk_space_usage) OVER s AS local_disk_space_usage_lag1,
        lag(memory_accesses_per_instruction) OVER s AS memory_accesses_per_instruction_lag1,
        lag(memory_ratio_usage) OVER s AS memory_ratio_usage_lag1,
        lag(disk_ratio_usage) OVER s AS disk_ratio_usage_lag1,
        lag(efficiency) OVER s AS efficiency_lag1,
        assigned_memory_usage AS assigned_memory_usage_lead0,
        unmapped_page_cache AS unmapped_page_cache_lead0,
        maximum_memory_usage AS maximum_memory_usage_lead0,
        disk_io_time AS disk_io_time_lead0,
        local_disk_space_usage AS local_disk_space_usage_lead0,
        memory_accesses_per_instruction AS memory_accesses_per_instruction_lead0,
        memory_ratio_usage AS memory_ratio_usage_lead0,
        disk_ratio_usage AS disk_ratio_usage_lead0,
        efficiency AS efficiency_lead0
    FROM series WINDOW s AS (PARTITION BY job_id ORDER BY end_time)
)
