WITH
{{_interval_series}}
, cut AS (SELECT *, floor(n_steps::DOUBLE * 0.2::DOUBLE) AS t, floor(n_steps::DOUBLE * 0.4::DOUBLE) AS v FROM indexed)
SELECT job_id, end_time, step, CASE WHEN step >= n_steps - t THEN 'test' WHEN step >= n_steps - v THEN 'validation' ELSE 'train' END AS split FROM cut
