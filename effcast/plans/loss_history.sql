SELECT trial_id, epoch, split, sum(n_rows)::BIGINT AS n_rows,
    CASE WHEN sum(n_rows) <> 0 THEN sum(loss_sum) / sum(n_rows) END AS loss
FROM batch_losses GROUP BY trial_id, epoch, split
