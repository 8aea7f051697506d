WITH
{{_interval_series}}
, cut AS (SELECT *, floor(n_steps::DOUBLE * 0.7::DOUBLE)::BIGINT AS c FROM indexed)
SELECT job_id, end_time, step, CASE WHEN step < c - c % 32 THEN 'train' ELSE 'test' END AS split FROM cut
