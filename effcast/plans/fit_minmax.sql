WITH
{{_interval_series}}
SELECT job_id, 'cpu_rate' AS column_name, min(cpu_rate) AS min_value, max(cpu_rate) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_name, min(canonical_memory_usage) AS min_value, max(canonical_memory_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_name, min(assigned_memory_usage) AS min_value, max(assigned_memory_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_name, min(unmapped_page_cache) AS min_value, max(unmapped_page_cache) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_name, min(total_page_cache) AS min_value, max(total_page_cache) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_name, min(maximum_memory_usage) AS min_value, max(maximum_memory_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_name, min(disk_io_time) AS min_value, max(disk_io_time) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_name, min(local_disk_space_usage) AS min_value, max(local_disk_space_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_name, min(maximum_cpu_rate) AS min_value, max(maximum_cpu_rate) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_name, min(maximum_disk_io_time) AS min_value, max(maximum_disk_io_time) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_name, min(cycles_per_instruction) AS min_value, max(cycles_per_instruction) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_name, min(memory_accesses_per_instruction) AS min_value, max(memory_accesses_per_instruction) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_name, min(cpu_ratio_usage) AS min_value, max(cpu_ratio_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_name, min(memory_ratio_usage) AS min_value, max(memory_ratio_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_name, min(disk_ratio_usage) AS min_value, max(disk_ratio_usage) AS max_value FROM series GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_name, min(efficiency) AS min_value, max(efficiency) AS max_value FROM series GROUP BY job_id
