-- Distinct snapshot rows without any missing value.
SELECT DISTINCT * FROM feature_snapshot
WHERE COLUMNS(*) IS NOT NULL
