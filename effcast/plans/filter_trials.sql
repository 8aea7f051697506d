WITH
{{_trial_summary}}
SELECT trial_id, n_rows::BIGINT AS n_rows, mean_loss, last_iteration, checkpoint, last_loss FROM trial_summary WHERE NOT isnan(mean_loss) AND mean_loss < 0.001
