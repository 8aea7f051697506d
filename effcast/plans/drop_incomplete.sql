WITH
{{_enriched_rows}}
SELECT job_id, end_time, assigned_memory_usage, unmapped_page_cache, maximum_memory_usage, disk_io_time, local_disk_space_usage, memory_accesses_per_instruction, memory_ratio_usage, disk_ratio_usage, efficiency FROM enriched WHERE end_time IS NOT NULL AND assigned_memory_usage IS NOT NULL AND unmapped_page_cache IS NOT NULL AND maximum_memory_usage IS NOT NULL AND disk_io_time IS NOT NULL AND local_disk_space_usage IS NOT NULL AND memory_accesses_per_instruction IS NOT NULL AND memory_ratio_usage IS NOT NULL AND disk_ratio_usage IS NOT NULL AND efficiency IS NOT NULL
