WITH
{{_enriched_rows}}
SELECT job_id, end_time, quantile_cont(cpu_rate, 0.95) AS cpu_rate, quantile_cont(canonical_memory_usage, 0.95) AS canonical_memory_usage, quantile_cont(assigned_memory_usage, 0.95) AS assigned_memory_usage, quantile_cont(unmapped_page_cache, 0.95) AS unmapped_page_cache, quantile_cont(total_page_cache, 0.95) AS total_page_cache, quantile_cont(maximum_memory_usage, 0.95) AS maximum_memory_usage, quantile_cont(disk_io_time, 0.95) AS disk_io_time, quantile_cont(local_disk_space_usage, 0.95) AS local_disk_space_usage, quantile_cont(maximum_cpu_rate, 0.95) AS maximum_cpu_rate, quantile_cont(maximum_disk_io_time, 0.95) AS maximum_disk_io_time, quantile_cont(cycles_per_instruction, 0.95) AS cycles_per_instruction, quantile_cont(memory_accesses_per_instruction, 0.95) AS memory_accesses_per_instruction, quantile_cont(cpu_ratio_usage, 0.95) AS cpu_ratio_usage, quantile_cont(memory_ratio_usage, 0.95) AS memory_ratio_usage, quantile_cont(disk_ratio_usage, 0.95) AS disk_ratio_usage, quantile_cont(efficiency, 0.95) AS efficiency
FROM enriched GROUP BY job_id, end_time
