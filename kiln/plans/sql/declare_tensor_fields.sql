-- Rows whose features are not null and hold exactly 64 values, with their label index.
WITH v AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM photo_features))
SELECT f.photo_id, f.features, v.label_index FROM photo_features f JOIN v USING (label)
WHERE f.features IS NOT NULL AND len(f.features) = 64
