-- Two momentum SGD steps from zero weights on one worker, rate 0.001, momentum 0.9, batches of 32 positions mod n.
WITH valid AS (SELECT row_number() OVER () AS rid, photo_id, label, features::DOUBLE[] AS x FROM photo_features
  WHERE features IS NOT NULL AND len(features) = 64 AND list_bool_and([isfinite(v) FOR v IN features])),
voc AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_index FROM (SELECT DISTINCT label FROM photo_features)),
y AS (SELECT v.rid, voc.class_index AS label_index FROM valid v JOIN voc USING (label)),
pos AS (SELECT v.rid, v.photo_id, 0 AS shard,
  row_number() OVER (PARTITION BY 0 ORDER BY (('0x' || substr(md5('12345:order' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0), v.photo_id) - 1 AS p
  FROM valid v WHERE CASE WHEN (('0x' || substr(md5('12345:split' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END = 'train'),
sz AS (SELECT shard, count(*) AS n FROM pos GROUP BY shard),
dr1 AS (SELECT row_number() OVER () AS did, pos.rid FROM (SELECT shard, n, unnest(range(0, 32)) AS t FROM sz) d
  JOIN pos ON pos.shard = d.shard AND pos.p = d.t % d.n),
dr2 AS (SELECT row_number() OVER () AS did, pos.rid FROM (SELECT shard, n, unnest(range(32, 64)) AS t FROM sz) d
  JOIN pos ON pos.shard = d.shard AND pos.p = d.t % d.n),
e1 AS (SELECT dr1.did, voc.class_index, 1.0 / (SELECT count(*) FROM voc) - (voc.class_index = y.label_index)::INTEGER AS e,
  list_append(v.x, 1.0) AS x1 FROM dr1 JOIN valid v ON v.rid = dr1.rid JOIN y ON y.rid = dr1.rid, voc),
g1 AS (SELECT class_index, dim, sum(gv) / 32 AS g FROM (SELECT class_index, generate_subscripts(x1, 1) - 1 AS dim, unnest(x1) * e AS gv FROM e1) GROUP BY class_index, dim),
h AS (SELECT class_index, wv[1:64] AS weights, wv[65] AS bias FROM (SELECT class_index, [-0.001 * g FOR g IN list(g ORDER BY dim)] AS wv FROM g1 GROUP BY class_index)),
pz AS (SELECT dr2.did, h.class_index, list_dot_product(v.x, h.weights) + h.bias AS z, v.x, y.label_index
  FROM dr2 JOIN valid v ON v.rid = dr2.rid JOIN y ON y.rid = dr2.rid, h),
pm AS (SELECT did, max(z) AS m FROM pz GROUP BY did),
ps AS (SELECT pz.did, sum(exp(pz.z - pm.m)) AS s FROM pz JOIN pm USING (did) GROUP BY pz.did),
pe AS (SELECT pz.did, pz.class_index, exp(pz.z - pm.m) / ps.s - (pz.class_index = pz.label_index)::INTEGER AS e,
  list_append(pz.x, 1.0) AS x1 FROM pz JOIN pm USING (did) JOIN ps USING (did)),
g2 AS (SELECT class_index, dim, sum(gv) / 32 AS g FROM (SELECT class_index, generate_subscripts(x1, 1) - 1 AS dim, unnest(x1) * e AS gv FROM pe) GROUP BY class_index, dim)
SELECT g1.class_index::INTEGER AS class_index, g1.dim::INTEGER AS dim,
  -0.001 * g1.g - 0.001 * (0.9 * g1.g + g2.g) AS weight
FROM g1 JOIN g2 USING (class_index, dim)
