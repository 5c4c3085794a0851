-- Five epochs of full batches per shard from a wrapping iterator: draw t reads position t mod n.
WITH b AS (SELECT photo_id, CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split, floor((('0x' || substr(md5('12345:shard' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER AS shard, (('0x' || substr(md5('12345:order' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) AS o FROM labeled_photos),
r AS (SELECT photo_id, split, shard, row_number() OVER (PARTITION BY split, shard ORDER BY o, photo_id) - 1 AS pos FROM b),
g AS (SELECT split, shard, count(*) AS n FROM r GROUP BY split, shard),
t AS (SELECT split, count(*) AS total FROM r GROUP BY split),
s AS (SELECT split, CASE WHEN split = 'val' THEN greatest(1, total // 64) ELSE total // 64 END AS steps FROM t),
d AS (SELECT g.split, g.shard, g.n, s.steps, unnest(range(0, 5 * s.steps * 32)) AS t FROM g JOIN s USING (split))
SELECT d.split, d.shard, (d.t // (d.steps * 32))::INTEGER AS epoch, ((d.t // 32) % d.steps)::INTEGER AS step,
  (d.t % 32)::INTEGER AS slot, r.photo_id
FROM d JOIN r ON r.split = d.split AND r.shard = d.shard AND r.pos = d.t % d.n
