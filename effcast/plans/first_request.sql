WITH
{{_enriched_rows}}
SELECT job_id, cpu_request, memory_request, disk_space_request FROM first_valid_request
