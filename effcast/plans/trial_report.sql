WITH
{{_valid_trial_params}},
{{_trial_summary}}
SELECT s.trial_id, p.experiment, s.mean_loss, s.last_iteration, s.checkpoint, l.test_loss
FROM trial_summary s JOIN valid_params p USING (trial_id) LEFT JOIN trial_test_losses l USING (trial_id)
WHERE NOT isnan(s.mean_loss) AND s.mean_loss < 0.001
