{{_interval_series}},
full_scaled AS (
    SELECT job_id, end_time, (cpu_rate - min(cpu_rate) OVER j) / CASE WHEN max(cpu_rate) OVER j = min(cpu_rate) OVER j THEN 1.0 ELSE max(cpu_rate) OVER j - min(cpu_rate) OVER j END AS cpu_rate,
        (canonical_memory_usage - min(canonical_memory_usage) OVER j) / CASE WHEN max(canonical_memory_usage) OVER j = min(canonical_memory_usage) OVER j THEN 1.0 ELSE max(canonical_memory_usage) OVER j - min(canonical_memory_usage) OVER j END AS canonical_memory_usage,
        (assigned_memory_usage - min(assigned_memory_usage) OVER j) / CASE WHEN max(assigned_memory_usage) OVER j = min(assigned_memory_usage) OVER j THEN 1.0 ELSE max(assigned_memory_usage) OVER j - min(assigned_memory_usage) OVER j END AS assigned_memory_usage,
        (unmapped_page_cache - min(unmapped_page_cache) OVER j) / CASE WHEN max(unmapped_page_cache) OVER j = min(unmapped_page_cache) OVER j THEN 1.0 ELSE max(unmapped_page_cache) OVER j - min(unmapped_page_cache) OVER j END AS unmapped_page_cache,
        (total_page_cache - min(total_page_cache) OVER j) / CASE WHEN max(total_page_cache) OVER j = min(total_page_cache) OVER j THEN 1.0 ELSE max(total_page_cache) OVER j - min(total_page_cache) OVER j END AS total_page_cache,
        (maximum_memory_usage - min(maximum_memory_usage) OVER j) / CASE WHEN max(maximum_memory_usage) OVER j = min(maximum_memory_usage) OVER j THEN 1.0 ELSE max(maximum_memory_usage) OVER j - min(maximum_memory_usage) OVER j END AS maximum_memory_usage,
        (disk_io_time - min(disk_io_time) OVER j) / CASE WHEN max(disk_io_time) OVER j = min(disk_io_time) OVER j THEN 1.0 ELSE max(disk_io_time) OVER j - min(disk_io_time) OVER j END AS disk_io_time,
        (local_disk_space_usage - min(local_disk_space_usage) OVER j) / CASE WHEN max(local_disk_space_usage) OVER j = min(local_disk_space_usage) OVER j THEN 1.0 ELSE max(local_disk_space_usage) OVER j - min(local_disk_space_usage) OVER j END AS local_disk_space_usage,
        (maximum_cpu_rate - min(maximum_cpu_rate) OVER j) / CASE WHEN max(maximum_cpu_rate) OVER j = min(maximum_cpu_rate) OVER j THEN 1.0 ELSE max(maximum_cpu_rate) OVER j - min(maximum_cpu_rate) OVER j END AS maximum_cpu_rate,
        (maximum_disk_io_time - min(maximum_disk_io_time) OVER j) / CASE WHEN max(maximum_disk_io_time) OVER j = min(maximum_disk_io_time) OVER j THEN 1.0 ELSE max(maximum_disk_io_time) OVER j - min(maximum_disk_io_time) OVER j END AS maximum_disk_io_time,
        (cycles_per_instruction - min(cycles_per_instruction) OVER j) / CASE WHEN max(cycles_per_instruction) OVER j = min(cycles_per_instruction) OVER j THEN 1.0 ELSE max(cycles_per_instruction) OVER j - min(cycles_per_instruction) OVER j END AS cycles_per_instruction,
        (memory_accesses_per_instruction - min(memory_accesses_per_instruction) OVER j) / CASE WHEN max(memory_accesses_per_instruction) OVER j = min(memory_accesses_per_instruction) OVER j THEN 1.0 ELSE max(memory_accesses_per_instruction) OVER j - min(memory_accesses_per_instruction) OVER j END AS memory_accesses_per_instruction,
        (cpu_ratio_usage - min(cpu_ratio_usage) OVER j) / CASE WHEN max(cpu_ratio_usage) OVER j = min(cpu_ratio_usage) OVER j THEN 1.0 ELSE max(cpu_ratio_usage) OVER j - min(cpu_ratio_usage) OVER j END AS cpu_ratio_usage,
        (memory_ratio_usage - min(memory_ratio_usage) OVER j) / CASE WHEN max(memory_ratio_usage) OVER j = min(memory_ratio_usage) OVER j THEN 1.0 ELSE max(memory_ratio_usage) OVER j - min(memory_ratio_usage) OVER j END AS memory_ratio_usage,
        (disk_ratio_usage - min(disk_ratio_usage) OVER j) / CASE WHEN max(disk_ratio_usage) OVER j = min(disk_ratio_usage) OVER j THEN 1.0 ELSE max(disk_ratio_usage) OVER j - min(disk_ratio_usage) OVER j END AS disk_ratio_usage,
        (efficiency - min(efficiency) OVER j) / CASE WHEN max(efficiency) OVER j = min(efficiency) OVER j THEN 1.0 ELSE max(efficiency) OVER j - min(efficiency) OVER j END AS efficiency
    FROM series WINDOW j AS (PARTITION BY job_id)
)
