WITH
{{_interval_series}}
SELECT job_id, end_time, step, CASE WHEN step < 4032 THEN 'train' ELSE 'test' END AS split FROM indexed
