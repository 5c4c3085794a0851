-- The 1,000 rows with the smallest photo_id.
SELECT photo_id, label FROM labeled_photos ORDER BY photo_id LIMIT 1000
