WITH reached AS (
    SELECT trial_id, training_iteration AS rung, loss FROM (
        SELECT *, row_number() OVER (PARTITION BY trial_id, training_iteration ORDER BY timestamp DESC, loss DESC) AS rn
        FROM trial_progress WHERE training_iteration IN (5, 10, 20))
    WHERE rn = 1),
rows AS (SELECT p.experiment, r.rung::INT AS rung, r.trial_id, r.loss FROM reached r JOIN trial_params p USING (trial_id)),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY experiment, rung ORDER BY (loss IS NULL OR isnan(loss)),
            CASE WHEN NOT isnan(loss) THEN loss END NULLS LAST, trial_id))::INT AS rank,
        count(*) OVER (PARTITION BY experiment, rung) AS cnt
    FROM rows)
SELECT experiment, rung, trial_id, loss, rank, rank <= greatest(1, floor(cnt / 2)) AS kept FROM ranked
