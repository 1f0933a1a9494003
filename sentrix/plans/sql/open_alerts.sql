-- One open bust-out alert per candidate with its priority band.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                                   '$."probability(1)"') AS DOUBLE) AS probability FROM d),
c AS (SELECT * FROM p WHERE probability >= 0.5)
SELECT substring(sha256(concat_ws('|', 'bo_rf_v3', 'bust_out', CAST(acct_no AS VARCHAR), '2020-12-31')), 1, 32) AS alert_id,
       CAST(acct_no AS VARCHAR) AS object_id, 'open' AS status, 'bust_out' AS crime_type,
       'bo_rf_v3' AS model_version, 'account' AS object_type, DATE '2020-12-31' AS as_of_date,
       TIMESTAMP '2021-01-02 00:00:00' AS opened_at, probability AS score, 0.5 AS decision_threshold,
       CASE WHEN probability < 0.6 THEN 'Low' WHEN probability < 0.75 THEN 'Medium'
            WHEN probability < 0.85 THEN 'Medium-High' ELSE 'High' END AS priority
FROM c
