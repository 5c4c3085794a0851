-- Effective rate and batch per trial and epoch under worker scaling and a tenfold cut every 7 epochs.
WITH e AS (SELECT trial_id, lr, shards, batch_size, unnest(range(0, epochs)) AS epoch FROM tuning_trials WHERE epochs >= 1)
SELECT trial_id, epoch::INTEGER AS epoch, lr * shards * pow(0.1, floor(epoch / 7)) AS effective_lr, (batch_size * shards)::INTEGER AS effective_batch FROM e
