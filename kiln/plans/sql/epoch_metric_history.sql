-- Rows, mean loss and accuracy per trial, epoch and split.
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id))
SELECT trial_id, epoch, split, count(*)::BIGINT AS n, avg(loss) AS loss, avg((prediction = label_index)::INTEGER::DOUBLE) AS accuracy
FROM j GROUP BY trial_id, epoch, split
