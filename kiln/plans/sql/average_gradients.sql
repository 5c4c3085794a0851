-- Mean gradient at checkpoint 9001 over step 0 of two workers: 32 draws per shard, position t mod n.
WITH valid AS (SELECT row_number() OVER () AS rid, photo_id, label, features::DOUBLE[] AS x FROM photo_features
  WHERE features IS NOT NULL AND len(features) = 64 AND list_bool_and([isfinite(v) FOR v IN features])),
h AS (SELECT DISTINCT class_index, label, weights, bias FROM head_weights WHERE checkpoint_id = 9001),
y AS (SELECT v.rid, h.class_index AS label_index FROM valid v JOIN h USING (label)),
pos AS (SELECT v.rid, v.photo_id, floor((('0x' || substr(md5('12345:shard' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER AS shard,
  row_number() OVER (PARTITION BY floor((('0x' || substr(md5('12345:shard' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) * 2)::INTEGER ORDER BY (('0x' || substr(md5('12345:order' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0), v.photo_id) - 1 AS p
  FROM valid v WHERE CASE WHEN (('0x' || substr(md5('12345:split' || ':' || v.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END = 'train'),
sz AS (SELECT shard, count(*) AS n FROM pos GROUP BY shard),
dr AS (SELECT row_number() OVER () AS did, pos.rid FROM (SELECT shard, n, unnest(range(0, 32)) AS t FROM sz) d
  JOIN pos ON pos.shard = d.shard AND pos.p = d.t % d.n),
pz AS (SELECT dr.did, h.class_index, list_dot_product(v.x, h.weights) + h.bias AS z, v.x, y.label_index
  FROM dr JOIN valid v ON v.rid = dr.rid JOIN y ON y.rid = dr.rid, h),
pm AS (SELECT did, max(z) AS m FROM pz GROUP BY did),
ps AS (SELECT pz.did, sum(exp(pz.z - pm.m)) AS s FROM pz JOIN pm USING (did) GROUP BY pz.did),
pe AS (SELECT pz.did, pz.class_index, exp(pz.z - pm.m) / ps.s - (pz.class_index = pz.label_index)::INTEGER AS e,
  list_append(pz.x, 1.0) AS x1 FROM pz JOIN pm USING (did) JOIN ps USING (did)),
g AS (SELECT class_index, generate_subscripts(x1, 1) - 1 AS dim, unnest(x1) * e AS gv FROM pe),
gm AS (SELECT class_index, dim, sum(gv) / (SELECT count(*) FROM dr) AS grad FROM g GROUP BY class_index, dim)
SELECT class_index::INTEGER AS class_index, dim::INTEGER AS dim, grad FROM gm
