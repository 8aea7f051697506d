WITH
{{_evaluated_forecasts}}
SELECT model_id, job_id, horizon, n, rmse, CASE WHEN mean_y <> 0 THEN rmse / mean_y END AS nrmse, CASE WHEN d1 <> 0 THEN rmse / d1 END AS rmsse, naive_rmse, CASE WHEN naive_rmse <> 0 THEN rmse / naive_rmse END AS ratio_to_naive FROM scores
