WITH
{{_interval_series}}
SELECT job_id, end_time, step, CASE WHEN step < floor(n_steps::DOUBLE * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split FROM indexed
