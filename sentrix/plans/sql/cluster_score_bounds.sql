-- Lowest and highest achievable summed anomaly score per segment peer group.
WITH s AS (
  SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'
), g AS (
  SELECT *, lower(trim(segment)) AS pg FROM s
), ids AS (
  SELECT pg, CAST(row_number() OVER (ORDER BY pg) - 1 AS INTEGER) AS cluster_id FROM (SELECT DISTINCT pg FROM g)
), r AS (
  SELECT g.*, ids.cluster_id FROM g JOIN ids USING (pg)
), long AS (
  SELECT cluster_id, 'amt_sum_30' AS feature, amt_sum_30 AS x FROM r UNION ALL
  SELECT cluster_id, 'amt_max_30', amt_max_30 FROM r UNION ALL
  SELECT cluster_id, 'cash_adv_sum_30', cash_adv_sum_30 FROM r UNION ALL
  SELECT cluster_id, 'util_ratio', util_ratio FROM r UNION ALL
  SELECT cluster_id, 'days_past_due', days_past_due FROM r UNION ALL
  SELECT cluster_id, 'new_payee_cnt_30', new_payee_cnt_30 FROM r
), w AS (
  SELECT column_name AS feature, anomaly_pos_weight AS wp, anomaly_neg_weight AS wn
  FROM feature_catalog WHERE model_id = 101 AND model_version = 1 AND is_anomaly = 1
), st AS (
  SELECT cluster_id, feature, avg(x) AS av, min(x) AS mn, max(x) AS mx, stddev_pop(x) AS sd
  FROM long GROUP BY cluster_id, feature
)
SELECT cluster_id,
       sum(CASE WHEN sd > 0 THEN least((mx - av) / sd * wp, abs(mn - av) / sd * wn, 0) ELSE 0 END) AS lo,
       sum(CASE WHEN sd > 0 THEN greatest((mx - av) / sd * wp, abs(mn - av) / sd * wn, 0) ELSE 0 END) AS hi
FROM st JOIN w USING (feature) GROUP BY cluster_id
