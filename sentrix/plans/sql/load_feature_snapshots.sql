-- The snapshot panel as a set.
SELECT DISTINCT * FROM feature_snapshot
