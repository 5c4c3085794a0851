-- Cross-entropy of every valid feature row under checkpoint 9002.
WITH valid AS (SELECT row_number() OVER () AS rid, photo_id, label, features::DOUBLE[] AS x FROM photo_features
  WHERE features IS NOT NULL AND len(features) = 64 AND list_bool_and([isfinite(v) FOR v IN features])),
h AS (SELECT DISTINCT class_index, label, weights, bias FROM head_weights WHERE checkpoint_id = 9002),
z AS (SELECT v.rid, h.class_index, list_dot_product(v.x, h.weights) + h.bias AS z FROM valid v, h),
mx AS (SELECT z.rid, max(z.z) AS m FROM z GROUP BY z.rid),
pr AS (SELECT z.rid, min(z.class_index) AS prediction FROM z JOIN mx USING (rid) WHERE z.z = mx.m GROUP BY z.rid),
lse AS (SELECT z.rid, mx.m + ln(sum(exp(z.z - mx.m))) AS lse FROM z JOIN mx USING (rid) GROUP BY z.rid, mx.m),
y AS (SELECT v.rid, v.photo_id, h.class_index AS label_index FROM valid v JOIN h USING (label)),
ly AS (SELECT y.rid, y.photo_id, y.label_index, lse.lse - z.z AS loss FROM y JOIN lse USING (rid) JOIN z ON z.rid = y.rid AND z.class_index = y.label_index)
SELECT photo_id, label_index::INTEGER AS label_index, loss FROM ly
