WITH
{{_interval_series}}
SELECT job_id, end_time, step, efficiency FROM indexed WHERE step < 32
