-- Distinct (account, label) pairs of the snapshot panel.
SELECT DISTINCT acct_no, bust_out FROM feature_snapshot
