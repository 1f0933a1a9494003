-- Summed split scores per attribute of forest aml_df_1 divided by its number of trees.
WITH RECURSIVE t AS (SELECT DISTINCT model_version, tree_id, tree FROM forest_trees WHERE model_version = 'aml_df_1'),
n(tree_id, j) AS (
  SELECT tree_id, CAST(tree AS JSON) FROM t
  UNION ALL
  SELECT n.tree_id, c.j FROM n, unnest([json_extract(n.j, '$.leftChild_'), json_extract(n.j, '$.rightChild_')]) AS c(j)
  WHERE c.j IS NOT NULL
)
SELECT json_extract_string(j, '$.split_.attr_') AS attr,
       sum(CAST(json_extract_string(j, '$.split_.score_') AS DOUBLE)) / (SELECT count(*) FROM t) AS importance
FROM n WHERE CAST(json_extract_string(j, '$.maxDepth_') AS INTEGER) <> 0
GROUP BY 1 ORDER BY importance DESC, attr
