-- Mean, minimum, maximum and population deviation of each anomaly feature per segment peer group.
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
)
SELECT cluster_id, feature, avg(x) AS avg_value, min(x) AS min_value, max(x) AS max_value,
       stddev_pop(x) AS std_value
FROM long GROUP BY cluster_id, feature
