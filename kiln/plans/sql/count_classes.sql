-- Number of distinct labels.
SELECT count(DISTINCT label)::BIGINT AS num_classes FROM labeled_photos
