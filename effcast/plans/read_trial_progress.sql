SELECT trial_id, training_iteration, loss, timestamp, iterations_since_restore FROM trial_progress
