-- Percentile-rank anomaly score: weighted distance from the peer median, min-max scaled.
WITH s AS (SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'),
g AS (SELECT *, lower(trim(segment)) AS pg FROM s),
ids AS (SELECT pg, CAST(row_number() OVER (ORDER BY pg) - 1 AS INTEGER) AS cluster_id FROM (SELECT DISTINCT pg FROM g)),
r AS (SELECT g.*, ids.cluster_id FROM g JOIN ids USING (pg)),
long AS (
  SELECT acct_no, pg, 'amt_sum_30' AS feature, coalesce(amt_sum_30, 0) AS x FROM r UNION ALL
  SELECT acct_no, pg, 'amt_max_30', coalesce(amt_max_30, 0) FROM r UNION ALL
  SELECT acct_no, pg, 'cash_adv_sum_30', coalesce(cash_adv_sum_30, 0) FROM r UNION ALL
  SELECT acct_no, pg, 'util_ratio', coalesce(util_ratio, 0) FROM r UNION ALL
  SELECT acct_no, pg, 'days_past_due', coalesce(days_past_due, 0) FROM r UNION ALL
  SELECT acct_no, pg, 'new_payee_cnt_30', coalesce(new_payee_cnt_30, 0) FROM r),
pc AS (SELECT acct_no, pg, feature, (rank() OVER w + (count(*) OVER (PARTITION BY pg, feature, x) - 1) / 2.0) / count(*) OVER (PARTITION BY pg, feature) AS pct
       FROM long WINDOW w AS (PARTITION BY pg, feature ORDER BY x)),
wt AS (SELECT column_name AS feature,
              CASE WHEN abs(anomaly_pos_weight) = 0 THEN 1.0 ELSE abs(anomaly_pos_weight) END AS wp,
              CASE WHEN abs(anomaly_neg_weight) = 0 THEN 1.0 ELSE abs(anomaly_neg_weight) END AS wn
       FROM feature_catalog WHERE model_id = 101 AND model_version = 1 AND is_anomaly = 1),
nw AS (SELECT feature, wp / sum(wp) OVER () AS wp, wn / sum(wn) OVER () AS wn FROM wt),
acc AS (SELECT acct_no, pg, 100 * avg(2 * abs(0.5 - pct) * CASE WHEN pct > 0.5 THEN wp ELSE wn END) AS a
        FROM pc JOIN nw USING (feature) GROUP BY ALL)
SELECT acct_no, pg AS peer_group, a AS accumulated_score,
       CASE WHEN max(a) OVER () > min(a) OVER () THEN (a - min(a) OVER ()) / (max(a) OVER () - min(a) OVER ()) END AS anomaly_score
FROM acc
