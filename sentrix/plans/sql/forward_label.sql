-- The label one snapshot later within the account.
SELECT acct_no, fc_agg_summary_date, bust_out,
       lead(bust_out) OVER (PARTITION BY acct_no ORDER BY fc_agg_summary_date) AS target
FROM (SELECT DISTINCT * FROM feature_snapshot)
