-- Candidates with an open bust-out alert; earliest opened wins.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                                   '$."probability(1)"') AS DOUBLE) AS probability FROM d),
c AS (SELECT * FROM p WHERE probability >= 0.5),
m AS (SELECT c.acct_no, a.alert_id,
             row_number() OVER (PARTITION BY c.acct_no ORDER BY a.opened_at, a.alert_id) AS rn
      FROM c JOIN alert_history a ON trim(a.object_id) = CAST(c.acct_no AS VARCHAR)
      WHERE a.crime_type = 'bust_out' AND a.status = 'open')
SELECT acct_no, 'already open' AS suppression_reason, alert_id AS parent_alert_id FROM m WHERE rn = 1
