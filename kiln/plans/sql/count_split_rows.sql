-- Rows per split.
SELECT split, count(*)::BIGINT AS n FROM (SELECT CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split FROM labeled_photos) GROUP BY split
