-- Open alerts for candidates that have no alert history of any kind.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                                   '$."probability(1)"') AS DOUBLE) AS probability FROM d),
c AS (SELECT * FROM p WHERE probability >= 0.5
      AND CAST(acct_no AS VARCHAR) NOT IN (SELECT trim(object_id) FROM alert_history))
SELECT CAST(acct_no AS VARCHAR) AS object_id, probability AS score, 'open' AS status,
       CASE WHEN probability < 0.6 THEN 'Low' WHEN probability < 0.75 THEN 'Medium'
            WHEN probability < 0.85 THEN 'Medium-High' ELSE 'High' END AS priority
FROM c
