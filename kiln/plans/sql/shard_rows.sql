-- Split and one of two shards for every row.
SELECT photo_id, CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split, floor((('0x' || substr(md5('12345:shard' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER AS shard FROM labeled_photos
