WITH
{{_trial_summary}}
, cand AS (
    SELECT p.experiment, s.trial_id, s.last_iteration, s.last_loss
    FROM trial_summary s JOIN trial_params p USING (trial_id) WHERE NOT isnan(s.last_loss))
SELECT experiment, trial_id, last_iteration, last_loss FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY last_loss, trial_id) AS rn FROM cand)
WHERE rn = 1
