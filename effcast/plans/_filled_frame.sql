{{_reduced_frame}},
filled AS (
    SELECT job_id, end_time,
        coalesce(assigned_memory_usage_lag1, avg(assigned_memory_usage_lag1) OVER j, 0.0) AS assigned_memory_usage_lag1,
        coalesce(unmapped_page_cache_lag1, avg(unmapped_page_cache_lag1) OVER j, 0.0) AS unmapped_page_cache_lag1,
        coalesce(maximum_memory_usage_lag1, avg(maximum_memory_usage_lag1) OVER j, 0.0) AS maximum_memory_usage_lag1,
        coalesce(disk_io_time_lag1, avg(disk_io_time_lag1) OVER j, 0.0) AS disk_io_time_lag1,
        coalesce(local_disk_space_usage_lag1, avg(local_disk_space_usage_lag1) OVER j, 0.0) AS local_disk_space_usage_lag1,
        coalesce(memory_accesses_per_instruction_lag1, avg(memory_accesses_per_instruction_lag1) OVER j, 0.0) AS memory_accesses_per_instruction_lag1,
        coalesce(memory_ratio_usage_lag1, avg(memory_ratio_usage_lag1) OVER j, 0.0) AS memory_ratio_usage_lag1,
        coalesce(disk_ratio_usage_lag1, avg(disk_ratio_usage_lag1) OVER j, 0.0) AS disk_ratio_usage_lag1,
        coalesce(efficiency_lag1, avg(efficiency_lag1) OVER j, 0.0) AS efficiency_lag1,
        coalesce(assigned_memory_usage_lead0, avg(assigned_memory_usage_lead0) OVER j, 0.0) AS assigned_memory_usage_lead0,
        coalesce(unmapped_page_cache_lead0, avg(unmapped_page_cache_lead0) OVER j, 0.0) AS unmapped_page_cache_lead0,
        coalesce(maximum_memory_usage_lead0, avg(maximum_memory_usage_lead0) OVER j, 0.0) AS maximum_memory_usage_lead0,
        coalesce(disk_io_time_lead0, avg(disk_io_time_lead0) OVER j, 0.0) AS disk_io_time_lead0,
        coalesce(local_disk_space_usage_lead0, avg(local_disk_space_usage_lead0) OVER j, 0.0) AS local_disk_space_usage_lead0,
        coalesce(memory_accesses_per_instruction_lead0, avg(memory_accesses_per_instruction_lead0) OVER j, 0.0) AS memory_accesses_per_instruction_lead0,
        coalesce(memory_ratio_usage_lead0, avg(memory_ratio_usage_lead0) OVER j, 0.0) AS memory_ratio_usage_lead0,
        coalesce(disk_ratio_usage_lead0, avg(disk_ratio_usage_lead0) OVER j, 0.0) AS disk_ratio_usage_lead0,
        coalesce(efficiency_lead0, avg(efficiency_lead0) OVER j, 0.0) AS efficiency_lead0,
        efficiency_lead0 IS NULL AS label_imputed
    FROM frame WINDOW j AS (PARTITION BY job_id)
)
