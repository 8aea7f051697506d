WITH
{{_enriched_rows}}
SELECT u.start_time, u.end_time, u.job_id, u.task_index, u.machine_id, u.cpu_rate, u.canonical_memory_usage, u.assigned_memory_usage, u.unmapped_page_cache, u.total_page_cache, u.maximum_memory_usage, u.disk_io_time, u.local_disk_space_usage, u.maximum_cpu_rate, u.maximum_disk_io_time, u.cycles_per_instruction, u.memory_accesses_per_instruction, u.sample_portion, u.aggregation_type, u.sampled_cpu_usage, r.cpu_request, r.memory_request, r.disk_space_request
FROM task_usage u LEFT JOIN first_valid_request r USING (job_id)
