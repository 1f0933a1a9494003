-- Prediction table of bo_rf_v3 scores at threshold 0.5.
WITH d AS (SELECT DISTINCT * FROM model_scores WHERE model_version = 'bo_rf_v3'),
p AS (SELECT acct_no, fc_agg_summary_date,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p FROM d),
s AS (SELECT DISTINCT acct_no, fc_agg_summary_date, CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label FROM feature_snapshot)
SELECT p.acct_no, p.fc_agg_summary_date, s.label AS target, CAST(p.p >= 0.5 AS INTEGER) AS prediction, p.p AS probability
FROM p LEFT JOIN s USING (acct_no, fc_agg_summary_date) WHERE p.p IS NOT NULL
