WITH
{{_enriched_rows}}
SELECT job_id, end_time, assigned_memory_usage, unmapped_page_cache, maximum_memory_usage, disk_io_time, local_disk_space_usage, memory_accesses_per_instruction, memory_ratio_usage, disk_ratio_usage, efficiency FROM enriched
