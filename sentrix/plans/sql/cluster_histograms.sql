-- Ten equal-width bins per segment peer group and anomaly feature.
WITH s AS (SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'),
g AS (SELECT *, lower(trim(segment)) AS pg FROM s),
ids AS (SELECT pg, CAST(row_number() OVER (ORDER BY pg) - 1 AS INTEGER) AS cluster_id FROM (SELECT DISTINCT pg FROM g)),
r AS (SELECT g.*, ids.cluster_id FROM g JOIN ids USING (pg)),
long AS (
  SELECT cluster_id AS k1, 'amt_sum_30' AS feature, amt_sum_30 AS x FROM r UNION ALL
  SELECT cluster_id, 'amt_max_30', amt_max_30 FROM r UNION ALL
  SELECT cluster_id, 'cash_adv_sum_30', cash_adv_sum_30 FROM r UNION ALL
  SELECT cluster_id, 'util_ratio', util_ratio FROM r UNION ALL
  SELECT cluster_id, 'days_past_due', days_past_due FROM r UNION ALL
  SELECT cluster_id, 'new_payee_cnt_30', new_payee_cnt_30 FROM r),
ranges AS (SELECT k1, feature, count(*) AS n,
                  CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
           FROM long WHERE x IS NOT NULL GROUP BY ALL),
bins AS (SELECT k1, feature, least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS xbin, count(*) AS c
         FROM long JOIN ranges USING (k1, feature) WHERE x IS NOT NULL GROUP BY ALL),
grid AS (SELECT k1, feature, n, lo, (hi - lo) / 10 AS width, CAST(b AS INTEGER) AS xbin FROM ranges, range(1, 11) t(b))
SELECT k1 AS cluster_id, feature, xbin, lo + (xbin - 1) * width AS xbeg, lo + xbin * width AS xend,
       CAST(coalesce(c, 0) AS BIGINT) AS item_count, coalesce(c, 0) * 100.0 / n AS item_percent
FROM grid LEFT JOIN bins USING (k1, feature, xbin)
