-- Per account and anomaly feature: raw value and weighted z-score deviation
-- from the segment peer group.
WITH s AS (
  SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'
), r AS (
  SELECT *, lower(trim(segment)) AS cluster_id FROM s
), long AS (
  SELECT acct_no, cluster_id, 'amt_sum_30' AS feature, amt_sum_30 AS x FROM r UNION ALL
  SELECT acct_no, cluster_id, 'amt_max_30', amt_max_30 FROM r UNION ALL
  SELECT acct_no, cluster_id, 'cash_adv_sum_30', cash_adv_sum_30 FROM r UNION ALL
  SELECT acct_no, cluster_id, 'util_ratio', util_ratio FROM r UNION ALL
  SELECT acct_no, cluster_id, 'days_past_due', days_past_due FROM r UNION ALL
  SELECT acct_no, cluster_id, 'new_payee_cnt_30', new_payee_cnt_30 FROM r
), w AS (
  SELECT column_name AS feature, anomaly_pos_weight AS wp, anomaly_neg_weight AS wn
  FROM feature_catalog WHERE model_id = 101 AND model_version = 1 AND is_anomaly = 1
), st AS (
  SELECT cluster_id, feature, avg(x) AS av, stddev_pop(x) AS sd FROM long GROUP BY cluster_id, feature
)
SELECT acct_no, feature, x AS feature_value,
       CASE WHEN x IS NULL OR sd IS NULL OR sd <= 0 THEN 0
            WHEN x > av THEN (x - av) / sd * wp
            WHEN x < av THEN abs((x - av) / sd) * wn ELSE 0 END AS feature_score
FROM long JOIN st USING (cluster_id, feature) JOIN w USING (feature)
