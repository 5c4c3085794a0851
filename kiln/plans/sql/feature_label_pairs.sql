-- photo_id with the (features, label_index) pair.
WITH v AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM photo_features))
SELECT f.photo_id, {'features': f.features, 'label_index': v.label_index} AS pair FROM photo_features f JOIN v USING (label)
