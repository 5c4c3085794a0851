-- Each row's vocabulary index.
WITH v AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM labeled_photos))
SELECT p.photo_id, p.label, v.label_index FROM labeled_photos p JOIN v USING (label)
