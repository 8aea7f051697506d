trial_summary AS (
    SELECT trial_id, n_rows, mean_loss, training_iteration AS last_iteration,
        training_iteration - 1 AS checkpoint, loss AS last_loss
    FROM (
        SELECT *, count(*) OVER t AS n_rows, avg(loss) OVER t AS mean_loss,
            row_number() OVER (PARTITION BY trial_id ORDER BY timestamp DESC, training_iteration DESC, loss DESC) AS rn
        FROM trial_progress WINDOW t AS (PARTITION BY trial_id))
    WHERE rn = 1
)
