-- One row per node of every stored JSON tree, found by walking the nesting.
WITH RECURSIVE t AS (SELECT DISTINCT model_version, tree_id, tree FROM forest_trees),
n(model_version, tree_id, j, depth) AS (
  SELECT model_version, tree_id, CAST(tree AS JSON), 0 FROM t
  UNION ALL
  SELECT n.model_version, n.tree_id, c.j, n.depth + 1
  FROM n, unnest([json_extract(n.j, '$.leftChild_'), json_extract(n.j, '$.rightChild_')]) AS c(j)
  WHERE c.j IS NOT NULL
)
SELECT model_version, tree_id,
       CAST(json_extract_string(j, '$.id_') AS INTEGER) AS node_id,
       CAST(depth AS INTEGER) AS depth,
       CAST(json_extract_string(j, '$.maxDepth_') AS INTEGER) = 0 AS is_leaf,
       CAST(json_extract_string(j, '$.label_') AS INTEGER) AS label,
       json_extract_string(j, '$.split_.attr_') AS attr,
       json_extract_string(j, '$.split_.type_') AS split_type,
       CASE WHEN json_extract_string(j, '$.split_.type_') = 'CLASSIFICATION_NUMERICAL_SPLIT'
            THEN CAST(json_extract_string(j, '$.split_.splitValue_') AS DOUBLE) END AS split_value,
       CASE WHEN json_extract_string(j, '$.split_.type_') = 'CLASSIFICATION_CATEGORICAL_SPLIT'
            THEN CAST(json_extract(j, '$.split_.leftCategories_') AS VARCHAR[]) END AS left_categories,
       CAST(json_extract_string(j, '$.split_.score_') AS DOUBLE) AS score,
       CAST(json_extract_string(j, '$.leftChild_.id_') AS INTEGER) AS left_child,
       CAST(json_extract_string(j, '$.rightChild_.id_') AS INTEGER) AS right_child
FROM n
