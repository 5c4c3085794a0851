-- Unweighted mean over shards of each shard's mean loss and accuracy.
WITH s AS (SELECT DISTINCT * FROM step_scores),
j AS (SELECT s.*, t.batch_size FROM s JOIN tuning_trials t USING (trial_id)),
sh AS (SELECT trial_id, epoch, split, shard, avg(loss) AS l, avg((prediction = label_index)::INTEGER::DOUBLE) AS a
  FROM j GROUP BY trial_id, epoch, split, shard)
SELECT trial_id, epoch, split, count(*)::BIGINT AS n_shards, avg(l) AS loss, avg(a) AS accuracy FROM sh GROUP BY trial_id, epoch, split
