-- Candidates with a closed bust-out alert at least 10 days old and similarity >= 0.3; latest wins.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                                   '$."probability(1)"') AS DOUBLE) AS probability FROM d),
c AS (SELECT * FROM p WHERE probability >= 0.5),
s AS (SELECT DISTINCT * FROM feature_snapshot),
q AS (SELECT c.acct_no, a.alert_id, a.opened_at,
             CAST(DATE '2021-01-02' - CAST(a.opened_at AS DATE) AS INTEGER) AS age,
             1.0 / (1.0 + sqrt(pow(o.cnt_txn_30 - n.cnt_txn_30, 2) + pow(o.new_payee_cnt_30 - n.new_payee_cnt_30, 2))) AS sim
      FROM c JOIN alert_history a ON trim(a.object_id) = CAST(c.acct_no AS VARCHAR)
      LEFT JOIN s o ON o.acct_no = c.acct_no AND o.fc_agg_summary_date = a.as_of_date
      LEFT JOIN s n ON n.acct_no = c.acct_no AND n.fc_agg_summary_date = DATE '2020-12-31'
      WHERE a.crime_type = 'bust_out' AND a.status = 'closed'),
r AS (SELECT *, row_number() OVER (PARTITION BY acct_no ORDER BY opened_at DESC, alert_id) AS rn
      FROM q WHERE age >= 10 AND sim >= 0.3)
SELECT acct_no, 'similar and recent' AS suppression_reason, alert_id AS parent_alert_id,
       age AS recency_value, sim AS similarity_value
FROM r WHERE rn = 1
