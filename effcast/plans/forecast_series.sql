SELECT model_id, job_id, horizon,
    (row_number() OVER (PARTITION BY model_id, job_id, horizon ORDER BY end_time, y NULLS FIRST, yhat NULLS FIRST) - 1)::int AS position,
    end_time, y, yhat
FROM (SELECT DISTINCT model_id, job_id, end_time, horizon, y, yhat FROM forecasts)
