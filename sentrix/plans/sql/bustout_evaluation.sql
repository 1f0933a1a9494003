-- Threshold sweep 0.1..0.9 with class metrics, AUC and Gini of bo_rf_v3.
WITH d AS (SELECT DISTINCT * FROM model_scores WHERE model_version = 'bo_rf_v3'),
p AS (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p FROM d),
s AS (SELECT DISTINCT acct_no, fc_agg_summary_date,
             CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label FROM feature_snapshot),
x AS (SELECT p.*, s.label FROM p JOIN s USING (acct_no, fc_agg_summary_date)
      WHERE p.p IS NOT NULL AND s.label IS NOT NULL),
t AS (SELECT i / 10 AS thr FROM range(1, 10) r(i)),
cm AS (SELECT thr, count(*) FILTER (WHERE p >= thr AND label = 1) AS tp, count(*) FILTER (WHERE p >= thr AND label = 0) AS fp,
              count(*) FILTER (WHERE p < thr AND label = 0) AS tn, count(*) FILTER (WHERE p < thr AND label = 1) AS fn
       FROM t, x GROUP BY thr),
c AS (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM x GROUP BY p),
b AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
au AS (SELECT sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM b),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS precision_0, coalesce(tn / nullif(tn + fp, 0), 0) AS recall_0 FROM cm)
SELECT 'bo_rf_v3' AS model_version, thr AS probability_threshold, tp, fp, tn, fn, precision_1, recall_1,
       coalesce(2 * precision_1 * recall_1 / nullif(precision_1 + recall_1, 0), 0) AS f1_1, precision_0, recall_0,
       coalesce(2 * precision_0 * recall_0 / nullif(precision_0 + recall_0, 0), 0) AS f1_0, auc, 2 * auc - 1 AS gini
FROM m, au
