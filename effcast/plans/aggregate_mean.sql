WITH
{{_interval_series}}
SELECT job_id, end_time, n_rows, cpu_rate, canonical_memory_usage, assigned_memory_usage, unmapped_page_cache, total_page_cache, maximum_memory_usage, disk_io_time, local_disk_space_usage, maximum_cpu_rate, maximum_disk_io_time, cycles_per_instruction, memory_accesses_per_instruction, cpu_ratio_usage, memory_ratio_usage, disk_ratio_usage, efficiency FROM series
