-- Validation loss per trial and epoch: shard mean of the mean of batch means, and per-row mean.
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id)),
v AS (SELECT * FROM j WHERE split = 'val'),
b AS (SELECT trial_id, epoch, shard, step, avg(loss) AS bl FROM v GROUP BY ALL),
sh AS (SELECT trial_id, epoch, shard, avg(bl) AS sl FROM b GROUP BY ALL),
n AS (SELECT trial_id, epoch, avg(sl) AS loss_nominal FROM sh GROUP BY ALL),
r AS (SELECT trial_id, epoch, avg(loss) AS loss_rows FROM v GROUP BY ALL)
SELECT trial_id, epoch, loss_nominal, loss_rows FROM n JOIN r USING (trial_id, epoch)
