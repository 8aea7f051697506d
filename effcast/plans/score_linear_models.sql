WITH
{{_linear_scores}}
SELECT model_id, job_id, end_time, horizon, y, yhat FROM scored
