-- The labelled photo table, every row and column unchanged.
SELECT photo_id, path, modified_at, length, content, label FROM labeled_photos
