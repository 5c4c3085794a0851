-- features then label_index for every row.
WITH v AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM photo_features))
SELECT f.features, v.label_index FROM photo_features f JOIN v USING (label)
