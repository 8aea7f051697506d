WITH
{{_enriched_rows}}
SELECT job_id, end_time, max(cpu_rate) AS cpu_rate, max(canonical_memory_usage) AS canonical_memory_usage, max(assigned_memory_usage) AS assigned_memory_usage, max(unmapped_page_cache) AS unmapped_page_cache, max(total_page_cache) AS total_page_cache, max(maximum_memory_usage) AS maximum_memory_usage, max(disk_io_time) AS disk_io_time, max(local_disk_space_usage) AS local_disk_space_usage, max(maximum_cpu_rate) AS maximum_cpu_rate, max(maximum_disk_io_time) AS maximum_disk_io_time, max(cycles_per_instruction) AS cycles_per_instruction, max(memory_accesses_per_instruction) AS memory_accesses_per_instruction, max(cpu_ratio_usage) AS cpu_ratio_usage, max(memory_ratio_usage) AS memory_ratio_usage, max(disk_ratio_usage) AS disk_ratio_usage, max(efficiency) AS efficiency
FROM enriched GROUP BY job_id, end_time
