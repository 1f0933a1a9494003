-- ROC of bo_rf_v3 scores: false- and true-positive rates at each distinct score.
WITH d AS (SELECT DISTINCT * FROM model_scores WHERE model_version = 'bo_rf_v3'),
p AS (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p FROM d),
s AS (SELECT DISTINCT acct_no, fc_agg_summary_date,
             CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label FROM feature_snapshot),
x AS (SELECT p.*, s.label FROM p JOIN s USING (acct_no, fc_agg_summary_date)
      WHERE p.p IS NOT NULL AND s.label IS NOT NULL),
c AS (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM x GROUP BY p)
SELECT p AS threshold,
       sum(neg) OVER (ORDER BY p DESC) / sum(neg) OVER () AS fpr,
       sum(pos) OVER (ORDER BY p DESC) / sum(pos) OVER () AS tpr
FROM c
