-- The strongest reasons behind each account's anomaly score (see
-- peer_anomaly_scores), with its number of alerts.
WITH s AS (
  SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'
), g AS (
  SELECT *, lower(trim(segment)) AS pg FROM s
), ids AS (
  SELECT pg, CAST(row_number() OVER (ORDER BY pg) - 1 AS INTEGER) AS cluster_id FROM (SELECT DISTINCT pg FROM g)
), r AS (
  SELECT g.*, ids.cluster_id FROM g JOIN ids USING (pg)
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
  SELECT cluster_id, feature, avg(x) AS av, min(x) AS mn, max(x) AS mx, stddev_pop(x) AS sd
  FROM long GROUP BY cluster_id, feature
), b AS (
  SELECT cluster_id,
         sum(CASE WHEN sd > 0 THEN least((mx - av) / sd * wp, abs(mn - av) / sd * wn, 0) ELSE 0 END) AS lo,
         sum(CASE WHEN sd > 0 THEN greatest((mx - av) / sd * wp, abs(mn - av) / sd * wn, 0) ELSE 0 END) AS hi
  FROM st JOIN w USING (feature) GROUP BY cluster_id
), fs AS (
  SELECT long.acct_no, long.cluster_id,
         sum(CASE WHEN x IS NULL OR sd IS NULL OR sd <= 0 THEN 0
                  WHEN x > av THEN (x - av) / sd * wp
                  WHEN x < av THEN abs((x - av) / sd) * wn ELSE 0 END) AS total
  FROM long JOIN st USING (cluster_id, feature) JOIN w USING (feature)
  GROUP BY long.acct_no, long.cluster_id
), flagged AS (
  SELECT acct_no, (total - lo) / (hi - lo) AS anomaly_score FROM fs JOIN b USING (cluster_id)
  WHERE hi <> lo AND (total - lo) / (hi - lo) >= 0.5
), details AS (
  SELECT acct_no, feature, x AS feature_value, av AS peer_avg,
         CASE WHEN sd > 0 AND x > av THEN (x - av) / sd * wp WHEN sd > 0 AND x < av THEN abs((x - av) / sd) * wn END AS feature_score
  FROM long JOIN st USING (cluster_id, feature) JOIN w USING (feature)
), reasons AS (
  SELECT *, row_number() OVER (PARTITION BY acct_no ORDER BY feature_score DESC, feature) AS reason_rank
  FROM details WHERE feature_score > 0
), history AS (
  SELECT trim(object_id) AS object_id, count(*) AS prior_alerts, count(*) FILTER (status = 'open') AS open_alerts
  FROM alert_history GROUP BY trim(object_id)
)
SELECT acct_no, coalesce(reason_rank, 1) AS reason_rank, anomaly_score, feature, feature_value, peer_avg, feature_score,
       coalesce(prior_alerts, 0) AS prior_alerts, coalesce(open_alerts, 0) AS open_alerts
FROM flagged LEFT JOIN (SELECT * FROM reasons WHERE reason_rank <= 3) USING (acct_no)
LEFT JOIN history ON history.object_id = CAST(acct_no AS VARCHAR)
