-- Per study, the 'ok' trial with the lowest non-NaN final validation loss, ties to the lower trial_id.
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id)),
e AS (SELECT trial_id, epoch, avg(loss) AS loss FROM j WHERE split = 'val' GROUP BY trial_id, epoch),
m AS (SELECT trial_id, max(epoch) AS epoch FROM e GROUP BY trial_id),
f AS (SELECT e.trial_id, e.loss, t.study, t.lr FROM e JOIN m USING (trial_id, epoch) JOIN tuning_trials t USING (trial_id)
  WHERE t.status = 'ok' AND NOT isnan(e.loss)),
r AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY loss, trial_id) AS k FROM f)
SELECT study, trial_id, lr, loss FROM r WHERE k = 1
