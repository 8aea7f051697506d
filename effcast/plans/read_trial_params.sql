WITH
{{_valid_trial_params}}
SELECT * FROM valid_params
