-- Step and slot of each row within its (split, shard) in keyed shuffled order, batch 32.
WITH b AS (SELECT photo_id, CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split, floor((('0x' || substr(md5('12345:shard' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER AS shard, (('0x' || substr(md5('12345:order' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) AS o FROM labeled_photos),
r AS (SELECT photo_id, split, shard, row_number() OVER (PARTITION BY split, shard ORDER BY o, photo_id) - 1 AS pos FROM b)
SELECT photo_id, split, shard, (pos // 32)::INTEGER AS step, (pos % 32)::INTEGER AS slot FROM r
