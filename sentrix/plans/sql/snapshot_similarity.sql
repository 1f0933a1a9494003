-- Similarity of each closed alert's entity between the alert's as-of snapshot and 2020-12-31.
WITH s AS (SELECT DISTINCT * FROM feature_snapshot),
a AS (SELECT alert_id, TRY_CAST(trim(object_id) AS BIGINT) AS acct_no, as_of_date FROM alert_history
      WHERE status = 'closed')
SELECT a.alert_id, a.acct_no,
       1.0 / (1.0 + sqrt(pow(o.cnt_txn_30 - n.cnt_txn_30, 2) + pow(o.new_payee_cnt_30 - n.new_payee_cnt_30, 2))) AS similarity
FROM a LEFT JOIN s o ON o.acct_no = a.acct_no AND o.fc_agg_summary_date = a.as_of_date
       LEFT JOIN s n ON n.acct_no = a.acct_no AND n.fc_agg_summary_date = DATE '2020-12-31'
