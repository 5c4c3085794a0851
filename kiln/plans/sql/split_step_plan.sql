-- Rows per (split, label), the label's index and the split's steps per epoch at batch 32 on one worker.
WITH s AS (SELECT label, CASE WHEN (('0x' || substr(md5('12345:split' || ':' || photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split FROM labeled_photos),
c AS (SELECT split, label, count(*)::BIGINT AS n FROM s GROUP BY split, label),
v AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM labeled_photos)),
t AS (SELECT split, sum(n) AS total FROM c GROUP BY split)
SELECT c.split, c.label, v.label_index, c.n,
  (CASE WHEN c.split = 'val' THEN greatest(1, t.total // 32) ELSE t.total // 32 END)::BIGINT AS steps
FROM c JOIN v USING (label) JOIN t USING (split)
