WITH
{{_evaluated_forecasts}}
SELECT model_id, job_id, horizon, n, rmse FROM scores
