-- Accounts scored by bo_rf_v3 on 2020-12-31 with P(1) at or above 0.5.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS probability FROM d)
SELECT acct_no, fc_agg_summary_date AS as_of_date, model_version, probability FROM p WHERE probability >= 0.5
