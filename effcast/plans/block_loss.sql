WITH
{{_evaluated_forecasts}}
SELECT model_id, job_id, horizon, (position // 32)::int AS block, count(*)::bigint AS n, min(end_time) AS first_end_time, avg(abs(e)) AS loss
FROM evaluated GROUP BY model_id, job_id, horizon, position // 32
