-- Complete snapshot rows as a numeric feature array and a 1/0 label.
SELECT acct_no, fc_agg_summary_date,
       [cnt_txn_30, amt_sum_30, amt_max_30, cash_adv_sum_30, pay_sum_30, util_ratio, pay_ratio, days_past_due,
        new_payee_cnt_30, credit_limit] AS features,
       CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label
FROM (SELECT DISTINCT * FROM feature_snapshot WHERE COLUMNS(*) IS NOT NULL)
