WITH
{{_valid_trial_params}}
SELECT p.*, l.test_loss FROM valid_params p LEFT JOIN trial_test_losses l USING (trial_id)
