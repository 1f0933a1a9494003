-- Complete distinct rows, flagged when they are the account's latest complete row.
SELECT acct_no, fc_agg_summary_date,
       fc_agg_summary_date = max(fc_agg_summary_date) OVER (PARTITION BY acct_no) AS is_holdout
FROM (SELECT DISTINCT * FROM feature_snapshot WHERE COLUMNS(*) IS NOT NULL)
