-- Only the key, payload and label columns.
SELECT photo_id, content, label FROM labeled_photos
