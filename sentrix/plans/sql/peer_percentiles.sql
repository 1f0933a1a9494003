-- Average-rank percentile of each anomaly feature within the segment peer group.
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
  SELECT acct_no, pg, 'new_payee_cnt_30', coalesce(new_payee_cnt_30, 0) FROM r)
SELECT acct_no, feature, (rank() OVER w + (count(*) OVER (PARTITION BY pg, feature, x) - 1) / 2.0) / count(*) OVER (PARTITION BY pg, feature) AS pct
FROM long WINDOW w AS (PARTITION BY pg, feature ORDER BY x)
