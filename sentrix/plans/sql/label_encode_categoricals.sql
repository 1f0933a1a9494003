-- Integer codes of trimmed categorical values in ascending order.
WITH v AS (
  SELECT DISTINCT 'product_code' AS column_name, trim(product_code) AS value FROM feature_snapshot WHERE product_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'segment', trim(segment) FROM feature_snapshot WHERE segment IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT * FROM v)
