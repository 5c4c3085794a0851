-- Rows per (true class, predicted class) for each trial, epoch and split, copies removed.
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.* FROM s JOIN tuning_trials t USING (trial_id))
SELECT trial_id, epoch, split, label_index, prediction, count(*)::BIGINT AS n FROM j
GROUP BY trial_id, epoch, split, label_index, prediction
