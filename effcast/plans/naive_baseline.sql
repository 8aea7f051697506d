WITH
{{_evaluated_forecasts}}
SELECT model_id, job_id, horizon, n, naive_rmse, CASE WHEN mean_y <> 0 THEN naive_rmse / mean_y END AS naive_nrmse FROM scores
