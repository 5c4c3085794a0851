-- Every draw of five wrapped validation epochs on two workers, scored under checkpoint 9002.
WITH valid AS (SELECT row_number() OVER () AS rid, photo_id, label, features::DOUBLE[] AS x FROM photo_features
  WHERE features IS NOT NULL AND len(features) = 64 AND list_bool_and([isfinite(v) FOR v IN features])),
h AS (SELECT DISTINCT class_index, label, weights, bias FROM head_weights WHERE checkpoint_id = 9002),
z AS (SELECT v.rid, h.class_index, list_dot_product(v.x, h.weights) + h.bias AS z FROM valid v, h),
mx AS (SELECT z.rid, max(z.z) AS m FROM z GROUP BY z.rid),
pr AS (SELECT z.rid, min(z.class_index) AS prediction FROM z JOIN mx USING (rid) WHERE z.z = mx.m GROUP BY z.rid),
lse AS (SELECT z.rid, mx.m + ln(sum(exp(z.z - mx.m))) AS lse FROM z JOIN mx USING (rid) GROUP BY z.rid, mx.m),
y AS (SELECT v.rid, v.photo_id, h.class_index AS label_index FROM valid v JOIN h USING (label)),
ly AS (SELECT y.rid, y.photo_id, y.label_index, lse.lse - z.z AS loss FROM y JOIN lse USING (rid) JOIN z ON z.rid = y.rid AND z.class_index = y.label_index),
pos AS (SELECT v.rid, v.photo_id, floor((('0x' || substr(md5('12345:shard' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER AS shard,
  row_number() OVER (PARTITION BY floor((('0x' || substr(md5('12345:shard' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER ORDER BY (('0x' || substr(md5('12345:order' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0), v.photo_id) - 1 AS p
  FROM valid v WHERE CASE WHEN (('0x' || substr(md5('12345:split' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END = 'val'),
sz AS (SELECT shard, count(*) AS n FROM pos GROUP BY shard),
st AS (SELECT greatest(1, sum(n) // 64)::BIGINT AS s FROM sz),
d AS (SELECT sz.shard, sz.n, st.s, unnest(range(0, 5 * st.s * 32)) AS t FROM sz, st)
SELECT (d.t // (d.s * 32))::INTEGER AS epoch, d.shard, ((d.t // 32) % d.s)::INTEGER AS step, (d.t % 32)::INTEGER AS slot,
  pos.photo_id, ly.label_index::INTEGER AS label_index, pr.prediction::INTEGER AS prediction, ly.loss
FROM d JOIN pos ON pos.shard = d.shard AND pos.p = d.t % d.n JOIN ly ON ly.rid = pos.rid JOIN pr ON pr.rid = pos.rid
