-- Accuracy per trial, epoch and split: correct over rows, and the shard mean of correct over (S * B).
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id)),
sh AS (SELECT trial_id, epoch, split, shard, count(*) AS n, sum((prediction = label_index)::INTEGER) AS c,
  (max(step) + 1) * any_value(batch_size) AS nominal_rows FROM j GROUP BY trial_id, epoch, split, shard)
SELECT trial_id, epoch, split, sum(c) / sum(n) AS accuracy_rows, avg(c / nominal_rows) AS accuracy_nominal
FROM sh GROUP BY trial_id, epoch, split
