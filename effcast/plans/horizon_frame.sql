WITH
{{_interval_series}}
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
    lead(efficiency, 3) OVER s AS efficiency_h3, lead(efficiency, 6) OVER s AS efficiency_h6, lead(efficiency, 12) OVER s AS efficiency_h12
FROM series WINDOW s AS (PARTITION BY job_id ORDER BY end_time)
