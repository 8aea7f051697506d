WITH
{{_filled_frame}}
SELECT job_id, end_time, [assigned_memory_usage_lag1, unmapped_page_cache_lag1, maximum_memory_usage_lag1, disk_io_time_lag1, local_disk_space_usage_lag1, memory_accesses_per_instruction_lag1, memory_ratio_usage_lag1, disk_ratio_usage_lag1, efficiency_lag1] AS features, efficiency_lead0 AS label FROM filled
