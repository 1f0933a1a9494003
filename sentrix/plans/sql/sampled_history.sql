-- Every distinct snapshot of accounts that were ever labelled Y.
SELECT DISTINCT acct_no, fc_agg_summary_date, cnt_txn_30, cash_adv_sum_30, util_ratio, bust_out FROM feature_snapshot
WHERE acct_no IN (SELECT acct_no FROM feature_snapshot WHERE bust_out = 'Y')
