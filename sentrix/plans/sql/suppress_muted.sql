-- Candidates inside an analyst mute window at 2021-01-02 00:00:00; earliest window wins.
WITH d AS (SELECT DISTINCT * FROM model_scores
           WHERE model_version = 'bo_rf_v3' AND fc_agg_summary_date = DATE '2020-12-31'),
p AS (SELECT acct_no, TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                                   '$."probability(1)"') AS DOUBLE) AS probability FROM d),
c AS (SELECT * FROM p WHERE probability >= 0.5),
m AS (SELECT c.acct_no, s.alert_id, s.mute_start, s.mute_end,
             row_number() OVER (PARTITION BY c.acct_no ORDER BY s.mute_start, s.alert_id) AS rn
      FROM c JOIN alert_suppression s ON trim(s.object_id) = CAST(c.acct_no AS VARCHAR)
      WHERE s.crime_type = 'bust_out' AND s.mute_start IS NOT NULL AND s.mute_end IS NOT NULL
        AND s.mute_start <= TIMESTAMP '2021-01-02 00:00:00' AND TIMESTAMP '2021-01-02 00:00:00' <= s.mute_end)
SELECT acct_no, 'end_user_custom' AS suppression_reason, alert_id AS parent_alert_id, mute_start, mute_end
FROM m WHERE rn = 1
