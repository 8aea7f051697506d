WITH
{{_valid_trial_params}}
, joined AS (SELECT p.*, l.test_loss FROM valid_params p LEFT JOIN trial_test_losses l USING (trial_id))
SELECT experiment,
    (row_number() OVER (PARTITION BY experiment ORDER BY (test_loss IS NULL OR isnan(test_loss)),
        CASE WHEN NOT isnan(test_loss) THEN test_loss END NULLS LAST, trial_id))::INT AS rank,
    trial_id, job_id, decoder_layers, dim_att, dim_val, encoder_layers, n_heads, random_seed, test_loss
FROM joined
