-- Distinct snapshot rows with missing numeric features set to 0.
SELECT acct_no, fc_agg_summary_date, coalesce(cnt_txn_30, 0) AS cnt_txn_30, coalesce(amt_sum_30, 0) AS amt_sum_30,
       coalesce(amt_max_30, 0) AS amt_max_30, coalesce(cash_adv_sum_30, 0) AS cash_adv_sum_30,
       coalesce(pay_sum_30, 0) AS pay_sum_30, coalesce(util_ratio, 0) AS util_ratio, coalesce(pay_ratio, 0) AS pay_ratio,
       coalesce(days_past_due, 0) AS days_past_due, coalesce(new_payee_cnt_30, 0) AS new_payee_cnt_30,
       coalesce(credit_limit, 0) AS credit_limit, product_code, segment, bust_out
FROM (SELECT DISTINCT * FROM feature_snapshot)
