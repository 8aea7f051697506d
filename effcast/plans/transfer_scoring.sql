WITH
{{_linear_scores}},
eff_stats AS (SELECT job_id, min(efficiency) AS lo, max(efficiency) AS hi FROM series GROUP BY job_id),
fleet AS (
    SELECT s.model_id, s.job_id,
        s.y * CASE WHEN e.hi = e.lo THEN 1.0 ELSE e.hi - e.lo END + e.lo AS y,
        s.yhat * CASE WHEN e.hi = e.lo THEN 1.0 ELSE e.hi - e.lo END + e.lo AS yhat
    FROM scored s JOIN eff_stats e USING (job_id)
    JOIN linear_models m ON m.model_id = s.model_id
    WHERE m.job_id IS NULL AND m.kind = 'one_step' AND m.horizon = 0 AND s.y IS NOT NULL AND s.yhat IS NOT NULL)
SELECT model_id, job_id, count(*)::BIGINT AS n, sqrt(avg((y - yhat) ^ 2)) AS rmse,
    CASE WHEN avg(y) <> 0 THEN sqrt(avg((y - yhat) ^ 2)) / avg(y) END AS nrmse
FROM fleet GROUP BY model_id, job_id
