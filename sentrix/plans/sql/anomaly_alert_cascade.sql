-- Money-laundering alert decisions over peer anomaly scores: mute, then already open, then similar
-- and recent closed; else open.
WITH s0 AS (
  SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'
), g AS (
  SELECT *, lower(trim(segment)) AS pg FROM s0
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
),
sc AS (
  SELECT acct_no, fs.cluster_id, DATE '2020-12-31' AS as_of_date, (total - lo) / (hi - lo) AS anomaly_score
  FROM fs JOIN b USING (cluster_id) WHERE hi <> lo
),
c AS (SELECT acct_no, anomaly_score FROM sc WHERE anomaly_score >= 0.5),
s AS (SELECT DISTINCT * FROM feature_snapshot),
mu AS (SELECT acct_no, alert_id FROM (
         SELECT c.acct_no, x.alert_id, row_number() OVER (PARTITION BY c.acct_no ORDER BY x.mute_start, x.alert_id) rn
         FROM c JOIN alert_suppression x ON trim(x.object_id) = CAST(c.acct_no AS VARCHAR)
         WHERE x.crime_type = 'aml' AND x.mute_start IS NOT NULL AND x.mute_end IS NOT NULL
           AND x.mute_start <= TIMESTAMP '2021-01-02 00:00:00' AND TIMESTAMP '2021-01-02 00:00:00' <= x.mute_end)
       WHERE rn = 1),
op AS (SELECT acct_no, alert_id FROM (
         SELECT c.acct_no, a.alert_id, row_number() OVER (PARTITION BY c.acct_no ORDER BY a.opened_at, a.alert_id) rn
         FROM c JOIN alert_history a ON trim(a.object_id) = CAST(c.acct_no AS VARCHAR)
         WHERE a.crime_type = 'aml' AND a.status = 'open')
       WHERE rn = 1),
cl AS (SELECT acct_no, alert_id FROM (
         SELECT c.acct_no, a.alert_id,
                row_number() OVER (PARTITION BY c.acct_no ORDER BY a.opened_at DESC, a.alert_id) rn
         FROM c JOIN alert_history a ON trim(a.object_id) = CAST(c.acct_no AS VARCHAR)
         LEFT JOIN s o ON o.acct_no = c.acct_no AND o.fc_agg_summary_date = a.as_of_date
         LEFT JOIN s n ON n.acct_no = c.acct_no AND n.fc_agg_summary_date = DATE '2020-12-31'
         WHERE a.crime_type = 'aml' AND a.status = 'closed'
           AND DATE '2021-01-02' - CAST(a.opened_at AS DATE) >= 10
           AND 1.0 / (1.0 + sqrt(pow(o.cnt_txn_30 - n.cnt_txn_30, 2) + pow(o.new_payee_cnt_30 - n.new_payee_cnt_30, 2))) >= 0.3)
       WHERE rn = 1)
SELECT c.acct_no, c.anomaly_score,
       CASE WHEN mu.alert_id IS NULL AND op.alert_id IS NULL AND cl.alert_id IS NULL THEN 'open' ELSE 'suppressed' END AS status,
       CASE WHEN mu.alert_id IS NULL AND op.alert_id IS NULL AND cl.alert_id IS NULL THEN
            CASE WHEN c.anomaly_score < 0.6 THEN 'Low' WHEN c.anomaly_score < 0.75 THEN 'Medium'
                 WHEN c.anomaly_score < 0.85 THEN 'Medium-High' ELSE 'High' END END AS priority,
       CASE WHEN mu.alert_id IS NOT NULL THEN 'end_user_custom' WHEN op.alert_id IS NOT NULL THEN 'already open'
            WHEN cl.alert_id IS NOT NULL THEN 'similar and recent' END AS suppression_reason,
       coalesce(mu.alert_id, op.alert_id, cl.alert_id) AS parent_alert_id
FROM c LEFT JOIN mu USING (acct_no) LEFT JOIN op USING (acct_no) LEFT JOIN cl USING (acct_no)
