-- Distinct labels, exact match.
SELECT DISTINCT label FROM labeled_photos
