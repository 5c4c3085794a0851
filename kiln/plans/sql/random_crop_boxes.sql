-- Keyed crop box of every decodable training photo for epochs 0 to 4; sizes from the PNG header.
WITH d AS (SELECT row_number() OVER () AS rid, photo_id,
    ('0x' || substr(hex(content), 41, 8))::BIGINT::DOUBLE AS img_h, ('0x' || substr(hex(content), 33, 8))::BIGINT::DOUBLE AS img_w
  FROM labeled_photos WHERE (starts_with(hex(content), '89504E470D0A1A0A') AND ends_with(hex(content), '0000000049454E44AE426082')) AND CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END = 'train'),
e AS (SELECT d.*, unnest(range(0, 5)) AS epoch FROM d),
t AS (SELECT e.*, unnest(range(0, 10)) AS i FROM e),
a AS (SELECT *, img_h * img_w * (0.08 + 0.92 * (('0x' || substr(md5('12345:crop' || ':' || photo_id::VARCHAR || ':' || epoch::VARCHAR || ':' || i::VARCHAR || ':' || 0::VARCHAR), 1, 8))::BIGINT / 4294967296.0)) AS area,
    exp(ln(0.75) + ln(16.0 / 9.0) * (('0x' || substr(md5('12345:crop' || ':' || photo_id::VARCHAR || ':' || epoch::VARCHAR || ':' || i::VARCHAR || ':' || 1::VARCHAR), 1, 8))::BIGINT / 4294967296.0)) AS r FROM t),
b AS (SELECT *, round_even(sqrt(area * r), 0) AS bw, round_even(sqrt(area / r), 0) AS bh FROM a),
f AS (SELECT rid, epoch, i, floor((('0x' || substr(md5('12345:crop' || ':' || photo_id::VARCHAR || ':' || epoch::VARCHAR || ':' || i::VARCHAR || ':' || 2::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * (img_h - bh + 1)) AS top,
    floor((('0x' || substr(md5('12345:crop' || ':' || photo_id::VARCHAR || ':' || epoch::VARCHAR || ':' || i::VARCHAR || ':' || 3::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * (img_w - bw + 1)) AS lft, bh, bw
  FROM b WHERE bw > 0 AND bw <= img_w AND bh > 0 AND bh <= img_h),
k AS (SELECT *, row_number() OVER (PARTITION BY rid, epoch ORDER BY i) AS n FROM f),
fb AS (SELECT rid, epoch, photo_id, img_h, img_w,
    CASE WHEN img_w / img_h < 0.75 THEN img_w WHEN img_w / img_h > 4.0 / 3.0 THEN round_even(img_h * (4.0 / 3.0), 0) ELSE img_w END AS fw,
    CASE WHEN img_w / img_h < 0.75 THEN round_even(img_w / 0.75, 0) WHEN img_w / img_h > 4.0 / 3.0 THEN img_h ELSE img_h END AS fh FROM e)
SELECT fb.photo_id, fb.epoch::INTEGER AS epoch,
  coalesce(k.top, floor((fb.img_h - fb.fh) / 2))::INTEGER AS crop_top,
  coalesce(k.lft, floor((fb.img_w - fb.fw) / 2))::INTEGER AS crop_left,
  coalesce(k.bh, fb.fh)::INTEGER AS crop_height, coalesce(k.bw, fb.fw)::INTEGER AS crop_width
FROM fb LEFT JOIN k ON k.rid = fb.rid AND k.epoch = fb.epoch AND k.n = 1
