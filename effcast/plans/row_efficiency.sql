WITH
{{_enriched_rows}}
SELECT start_time, end_time, job_id, task_index, machine_id, efficiency FROM enriched_all
