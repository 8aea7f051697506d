WITH
{{_interval_series}}
SELECT job_id, end_time, step, n_steps FROM indexed
