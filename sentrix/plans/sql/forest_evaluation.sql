-- Binned-ROC AUC and Gini (thresholds i/99 plus the two corners) and confusion counts at 0.5.
WITH RECURSIVE t AS (SELECT DISTINCT model_version, tree_id, tree FROM forest_trees WHERE model_version = 'aml_df_1'),
n(tree_id, j) AS (
  SELECT tree_id, CAST(tree AS JSON) FROM t
  UNION ALL
  SELECT n.tree_id, c.j FROM n, unnest([json_extract(n.j, '$.leftChild_'), json_extract(n.j, '$.rightChild_')]) AS c(j)
  WHERE c.j IS NOT NULL
),
nodes AS (
  SELECT tree_id, CAST(json_extract_string(j, '$.id_') AS INTEGER) AS node_id,
         CAST(json_extract_string(j, '$.maxDepth_') AS INTEGER) = 0 AS is_leaf,
         CAST(json_extract_string(j, '$.label_') AS INTEGER) AS label,
         json_extract_string(j, '$.split_.attr_') AS attr,
         json_extract_string(j, '$.split_.type_') AS split_type,
         CAST(json_extract_string(j, '$.split_.splitValue_') AS DOUBLE) AS split_value,
         CAST(json_extract(j, '$.split_.leftCategories_') AS VARCHAR[]) AS left_categories,
         CAST(json_extract_string(j, '$.leftChild_.id_') AS INTEGER) AS left_child,
         CAST(json_extract_string(j, '$.rightChild_.id_') AS INTEGER) AS right_child
  FROM n
),
s AS (SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'),
r AS (
  SELECT p.party_id,
         CAST(p.party_type AS VARCHAR) AS party_type, CAST(p.segment AS VARCHAR) AS segment,
         CAST(p.country AS VARCHAR) AS country, CAST(p.credit_limit AS VARCHAR) AS credit_limit,
         CAST(p.annual_income AS VARCHAR) AS annual_income, CAST(p.risk_rating AS VARCHAR) AS risk_rating,
         CAST(p.kyc_status AS VARCHAR) AS kyc_status,
         CAST(s.cnt_txn_30 AS VARCHAR) AS cnt_txn_30, CAST(s.amt_sum_30 AS VARCHAR) AS amt_sum_30,
         CAST(s.amt_max_30 AS VARCHAR) AS amt_max_30, CAST(s.cash_adv_sum_30 AS VARCHAR) AS cash_adv_sum_30,
         CAST(s.pay_sum_30 AS VARCHAR) AS pay_sum_30, CAST(s.util_ratio AS VARCHAR) AS util_ratio,
         CAST(s.pay_ratio AS VARCHAR) AS pay_ratio, CAST(s.days_past_due AS VARCHAR) AS days_past_due,
         CAST(s.new_payee_cnt_30 AS VARCHAR) AS new_payee_cnt_30, CAST(s.product_code AS VARCHAR) AS product_code
  FROM party p JOIN s ON s.acct_no = p.party_id
),
v AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (sv FOR attr IN (party_type, segment, country, credit_limit, annual_income, risk_rating, kyc_status, cnt_txn_30,
                                                        amt_sum_30, amt_max_30, cash_adv_sum_30, pay_sum_30, util_ratio, pay_ratio, days_past_due, new_payee_cnt_30, product_code))),
walk(party_id, tree_id, node_id) AS (
  SELECT r.party_id, t.tree_id, CAST(json_extract_string(CAST(t.tree AS JSON), '$.id_') AS INTEGER) FROM r, t
  UNION ALL
  SELECT w.party_id, w.tree_id,
         CASE WHEN v.sv IS NULL
                OR (nd.split_type = 'CLASSIFICATION_CATEGORICAL_SPLIT' AND list_contains(nd.left_categories, trim(v.sv)))
                OR (nd.split_type = 'CLASSIFICATION_NUMERICAL_SPLIT' AND CAST(v.sv AS DOUBLE) <= nd.split_value)
              THEN nd.left_child ELSE nd.right_child END
  FROM walk w JOIN nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id AND NOT nd.is_leaf
  LEFT JOIN v ON v.party_id = w.party_id AND v.attr = nd.attr
),
scores AS (
  SELECT w.party_id, avg(nd.label) AS probability
  FROM walk w JOIN nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id AND nd.is_leaf
  GROUP BY w.party_id
),
preds AS (
  SELECT sc.party_id AS instance_id, CAST(p.bust_out AS INTEGER) AS target,
         CAST(sc.probability >= 0.5 AS INTEGER) AS prediction,
         CASE WHEN sc.probability >= 0.5 THEN sc.probability ELSE 1 - sc.probability END AS confidence,
         sc.probability AS positive_probability
  FROM scores sc JOIN party p ON p.party_id = sc.party_id
  JOIN train_split ts ON ts.instance_id = sc.party_id AND ts.is_in_train = 0
)
, grid AS (SELECT i, i / 99.0 AS th FROM range(0, 100) g(i)),
pts AS (
  SELECT g.th,
         (SELECT count(*) FROM preds WHERE target = 0 AND positive_probability >= g.th) * 1.0
           / nullif((SELECT count(*) FROM preds WHERE target = 0), 0) AS fpr,
         (SELECT count(*) FROM preds WHERE target = 1 AND positive_probability >= g.th) * 1.0
           / nullif((SELECT count(*) FROM preds WHERE target = 1), 0) AS tpr
  FROM grid g
  UNION ALL SELECT NULL, 0.0, 0.0 UNION ALL SELECT NULL, 1.0, 1.0
),
area AS (SELECT (fpr - lag(fpr) OVER (ORDER BY fpr, tpr)) * (tpr + lag(tpr) OVER (ORDER BY fpr, tpr)) / 2 AS a FROM pts),
ok AS (SELECT (SELECT count(*) FROM preds WHERE target = 1) > 0 AND (SELECT count(*) FROM preds WHERE target = 0) > 0 AS both)
SELECT CASE WHEN ok.both THEN (SELECT sum(a) FROM area) END AS auc,
       CASE WHEN ok.both THEN 2 * (SELECT sum(a) FROM area) - 1 END AS gini,
       (SELECT count(*) FROM preds WHERE prediction = 1 AND target = 1) AS tp,
       (SELECT count(*) FROM preds WHERE prediction = 1 AND target = 0) AS fp,
       (SELECT count(*) FROM preds WHERE prediction = 0 AND target = 0) AS tn,
       (SELECT count(*) FROM preds WHERE prediction = 0 AND target = 1) AS fn
FROM ok
