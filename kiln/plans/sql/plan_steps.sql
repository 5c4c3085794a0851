-- Steps per epoch of each split at batch 32 on one and two workers, also for an empty split.
WITH c AS (SELECT CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split FROM labeled_photos),
n AS (SELECT s.split, count(c.split)::BIGINT AS n FROM (VALUES ('train'), ('val')) s(split) LEFT JOIN c USING (split) GROUP BY s.split),
g AS (SELECT n.split, w.shards, n.n FROM n, (VALUES (1), (2)) w(shards))
SELECT split, shards::INTEGER AS shards, n,
  (CASE WHEN split = 'val' THEN greatest(1, n // (32 * shards)) ELSE n // (32 * shards) END)::BIGINT AS steps
FROM g
