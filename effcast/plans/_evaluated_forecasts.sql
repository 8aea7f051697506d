distinct_rows AS (
    SELECT DISTINCT model_id, job_id, end_time, horizon, y, yhat FROM forecasts
),
evaluated AS (
    SELECT *, y - yhat AS e,
        (row_number() OVER w - 1)::int AS position,
        lag(y, 1) OVER w AS y_lag1, lag(y, 2) OVER w AS y_lag2, lag(y, 3) OVER w AS y_lag3
    FROM distinct_rows WHERE y IS NOT NULL AND yhat IS NOT NULL
    WINDOW w AS (PARTITION BY model_id, job_id, horizon ORDER BY end_time, y, yhat)
),
scores AS (
    SELECT model_id, job_id, horizon, count(*)::bigint AS n,
        avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(y) AS mean_y,
        sqrt(avg(CASE WHEN y <> 0 THEN (e / y) ^ 2 END)) AS rmspe,
        sum(CASE WHEN y = 0 THEN 1 ELSE 0 END)::bigint AS n_skipped,
        avg(abs(y - y_lag1)) AS d1, avg(abs(y - y_lag2)) AS d2, avg(abs(y - y_lag3)) AS d3,
        sqrt(avg((y - y_lag1) ^ 2)) AS naive_rmse, sum(e * e) AS sse, abs(avg(e)) AS abs_bias
    FROM evaluated GROUP BY model_id, job_id, horizon
)
