-- Training loss per trial and epoch: per-row mean, and the shard mean of (loss sum / (S * B)).
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id)),
tr AS (SELECT * FROM j WHERE split = 'train'),
sh AS (SELECT trial_id, epoch, shard, sum(loss) / ((max(step) + 1) * any_value(batch_size)) AS nominal FROM tr GROUP BY trial_id, epoch, shard),
r AS (SELECT trial_id, epoch, avg(loss) AS loss_rows FROM tr GROUP BY trial_id, epoch),
n AS (SELECT trial_id, epoch, avg(nominal) AS loss_nominal FROM sh GROUP BY trial_id, epoch)
SELECT trial_id, epoch, loss_rows, loss_nominal FROM r JOIN n USING (trial_id, epoch)
