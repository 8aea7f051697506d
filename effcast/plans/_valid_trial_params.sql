valid_params AS (
    SELECT trial_id, experiment, trial_dir, job_id,
        json_extract(params_json, '$.batch_size')::DOUBLE::INTEGER AS batch_size,
        json_extract(params_json, '$.decoder_layers')::DOUBLE::INTEGER AS decoder_layers,
        json_extract(params_json, '$.dim_att')::DOUBLE::INTEGER AS dim_att,
        json_extract(params_json, '$.dim_val')::DOUBLE::INTEGER AS dim_val,
        json_extract(params_json, '$.encoder_layers')::DOUBLE::INTEGER AS encoder_layers,
        json_extract(params_json, '$.epochs')::DOUBLE::INTEGER AS epochs,
        json_extract(params_json, '$.input_feat_dec')::DOUBLE::INTEGER AS input_feat_dec,
        json_extract(params_json, '$.input_feat_enc')::DOUBLE::INTEGER AS input_feat_enc,
        json_extract(params_json, '$.lr_step')::DOUBLE::INTEGER AS lr_step,
        json_extract(params_json, '$.n_heads')::DOUBLE::INTEGER AS n_heads,
        json_extract(params_json, '$.prediction_step')::DOUBLE::INTEGER AS prediction_step,
        json_extract(params_json, '$.random_seed')::DOUBLE::INTEGER AS random_seed,
        json_extract(params_json, '$.seq_len')::DOUBLE::INTEGER AS seq_len,
        json_extract(params_json, '$.gamma')::DOUBLE AS gamma,
        json_extract(params_json, '$.lr')::DOUBLE AS lr
    FROM trial_params
    WHERE json_valid(params_json) AND json_type(params_json) = 'OBJECT'
      AND (json_type(params_json, '$.batch_size') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.batch_size') = 'DOUBLE' AND json_extract(params_json, '$.batch_size')::DOUBLE = floor(json_extract(params_json, '$.batch_size')::DOUBLE)))
      AND (json_type(params_json, '$.decoder_layers') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.decoder_layers') = 'DOUBLE' AND json_extract(params_json, '$.decoder_layers')::DOUBLE = floor(json_extract(params_json, '$.decoder_layers')::DOUBLE)))
      AND (json_type(params_json, '$.dim_att') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.dim_att') = 'DOUBLE' AND json_extract(params_json, '$.dim_att')::DOUBLE = floor(json_extract(params_json, '$.dim_att')::DOUBLE)))
      AND (json_type(params_json, '$.dim_val') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.dim_val') = 'DOUBLE' AND json_extract(params_json, '$.dim_val')::DOUBLE = floor(json_extract(params_json, '$.dim_val')::DOUBLE)))
      AND (json_type(params_json, '$.encoder_layers') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.encoder_layers') = 'DOUBLE' AND json_extract(params_json, '$.encoder_layers')::DOUBLE = floor(json_extract(params_json, '$.encoder_layers')::DOUBLE)))
      AND (json_type(params_json, '$.epochs') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.epochs') = 'DOUBLE' AND json_extract(params_json, '$.epochs')::DOUBLE = floor(json_extract(params_json, '$.epochs')::DOUBLE)))
      AND (json_type(params_json, '$.input_feat_dec') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.input_feat_dec') = 'DOUBLE' AND json_extract(params_json, '$.input_feat_dec')::DOUBLE = floor(json_extract(params_json, '$.input_feat_dec')::DOUBLE)))
      AND (json_type(params_json, '$.input_feat_enc') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.input_feat_enc') = 'DOUBLE' AND json_extract(params_json, '$.input_feat_enc')::DOUBLE = floor(json_extract(params_json, '$.input_feat_enc')::DOUBLE)))
      AND (json_type(params_json, '$.lr_step') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.lr_step') = 'DOUBLE' AND json_extract(params_json, '$.lr_step')::DOUBLE = floor(json_extract(params_json, '$.lr_step')::DOUBLE)))
      AND (json_type(params_json, '$.n_heads') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.n_heads') = 'DOUBLE' AND json_extract(params_json, '$.n_heads')::DOUBLE = floor(json_extract(params_json, '$.n_heads')::DOUBLE)))
      AND (json_type(params_json, '$.prediction_step') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.prediction_step') = 'DOUBLE' AND json_extract(params_json, '$.prediction_step')::DOUBLE = floor(json_extract(params_json, '$.prediction_step')::DOUBLE)))
      AND (json_type(params_json, '$.random_seed') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.random_seed') = 'DOUBLE' AND json_extract(params_json, '$.random_seed')::DOUBLE = floor(json_extract(params_json, '$.random_seed')::DOUBLE)))
      AND (json_type(params_json, '$.seq_len') IN ('UBIGINT', 'BIGINT') OR (json_type(params_json, '$.seq_len') = 'DOUBLE' AND json_extract(params_json, '$.seq_len')::DOUBLE = floor(json_extract(params_json, '$.seq_len')::DOUBLE)))
      AND json_type(params_json, '$.gamma') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND json_type(params_json, '$.lr') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
