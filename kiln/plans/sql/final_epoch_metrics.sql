-- Validation metrics of each trial's largest epoch with validation rows.
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id)),
e AS (SELECT trial_id, epoch, avg(loss) AS loss, avg((prediction = label_index)::INTEGER::DOUBLE) AS accuracy
  FROM j WHERE split = 'val' GROUP BY trial_id, epoch),
m AS (SELECT trial_id, max(epoch) AS epoch FROM e GROUP BY trial_id)
SELECT trial_id, epoch, loss, accuracy FROM e JOIN m USING (trial_id, epoch)
