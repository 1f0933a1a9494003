-- Actual against predicted class at 0.5 with the number correct.
WITH d AS (SELECT DISTINCT * FROM model_scores WHERE model_version = 'bo_rf_v3'),
p AS (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p FROM d),
s AS (SELECT DISTINCT acct_no, fc_agg_summary_date,
             CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label FROM feature_snapshot),
x AS (SELECT p.*, s.label FROM p JOIN s USING (acct_no, fc_agg_summary_date)
      WHERE p.p IS NOT NULL AND s.label IS NOT NULL),
c AS (SELECT label AS actual, CAST(p >= 0.5 AS INTEGER) AS predicted, count(*) AS row_count FROM x GROUP BY ALL)
SELECT actual, predicted, row_count, CAST(sum(CASE WHEN actual = predicted THEN row_count ELSE 0 END) OVER () AS BIGINT) AS n_correct FROM c
