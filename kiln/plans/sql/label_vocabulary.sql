-- Distinct labels ranked from 0 in code-point order.
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM labeled_photos)
