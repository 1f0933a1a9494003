-- Bust-out alert decisions: mute, then already open, then similar and recent closed; else open.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                                   '$."probability(1)"') AS DOUBLE) AS probability FROM d),
c AS (SELECT * FROM p WHERE probability >= 0.5),
s AS (SELECT DISTINCT * FROM feature_snapshot),
mu AS (SELECT acct_no, alert_id FROM (
         SELECT c.acct_no, x.alert_id, row_number() OVER (PARTITION BY c.acct_no ORDER BY x.mute_start, x.alert_id) rn
         FROM c JOIN alert_suppression x ON trim(x.object_id) = CAST(c.acct_no AS VARCHAR)
         WHERE x.crime_type = 'bust_out' AND x.mute_start IS NOT NULL AND x.mute_end IS NOT NULL
           AND x.mute_start <= TIMESTAMP '2021-01-02 00:00:00' AND TIMESTAMP '2021-01-02 00:00:00' <= x.mute_end)
       WHERE rn = 1),
op AS (SELECT acct_no, alert_id FROM (
         SELECT c.acct_no, a.alert_id, row_number() OVER (PARTITION BY c.acct_no ORDER BY a.opened_at, a.alert_id) rn
         FROM c JOIN alert_history a ON trim(a.object_id) = CAST(c.acct_no AS VARCHAR)
         WHERE a.crime_type = 'bust_out' AND a.status = 'open')
       WHERE rn = 1),
cl AS (SELECT acct_no, alert_id FROM (
         SELECT c.acct_no, a.alert_id,
                row_number() OVER (PARTITION BY c.acct_no ORDER BY a.opened_at DESC, a.alert_id) rn
         FROM c JOIN alert_history a ON trim(a.object_id) = CAST(c.acct_no AS VARCHAR)
         LEFT JOIN s o ON o.acct_no = c.acct_no AND o.fc_agg_summary_date = a.as_of_date
         LEFT JOIN s n ON n.acct_no = c.acct_no AND n.fc_agg_summary_date = DATE '2020-12-31'
         WHERE a.crime_type = 'bust_out' AND a.status = 'closed'
           AND DATE '2021-01-02' - CAST(a.opened_at AS DATE) >= 10
           AND 1.0 / (1.0 + sqrt(pow(o.cnt_txn_30 - n.cnt_txn_30, 2) + pow(o.new_payee_cnt_30 - n.new_payee_cnt_30, 2))) >= 0.3)
       WHERE rn = 1)
SELECT c.acct_no, c.probability,
       CASE WHEN mu.alert_id IS NULL AND op.alert_id IS NULL AND cl.alert_id IS NULL THEN 'open' ELSE 'suppressed' END AS status,
       CASE WHEN mu.alert_id IS NULL AND op.alert_id IS NULL AND cl.alert_id IS NULL THEN
            CASE WHEN c.probability < 0.6 THEN 'Low' WHEN c.probability < 0.75 THEN 'Medium'
                 WHEN c.probability < 0.85 THEN 'Medium-High' ELSE 'High' END END AS priority,
       CASE WHEN mu.alert_id IS NOT NULL THEN 'end_user_custom' WHEN op.alert_id IS NOT NULL THEN 'already open'
            WHEN cl.alert_id IS NOT NULL THEN 'similar and recent' END AS suppression_reason,
       coalesce(mu.alert_id, op.alert_id, cl.alert_id) AS parent_alert_id
FROM c LEFT JOIN mu USING (acct_no) LEFT JOIN op USING (acct_no) LEFT JOIN cl USING (acct_no)
