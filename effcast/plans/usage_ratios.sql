WITH
{{_enriched_rows}}
SELECT start_time, end_time, job_id, task_index, machine_id, cpu_ratio_usage, memory_ratio_usage, disk_ratio_usage FROM enriched_all
