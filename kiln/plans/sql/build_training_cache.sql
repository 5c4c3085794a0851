-- Every row with its label index and keyed split.
WITH v AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM labeled_photos))
SELECT p.photo_id, p.content, p.label, v.label_index, CASE WHEN (('0x' || substr(md5('12345:split' || ':' || p.photo_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.9 THEN 'train' ELSE 'val' END AS split
FROM labeled_photos p JOIN v USING (label)
