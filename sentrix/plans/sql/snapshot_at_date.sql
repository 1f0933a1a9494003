-- Id, date and the clustering and anomaly features of feature set 101 v1 on 2020-12-31.
SELECT DISTINCT acct_no, fc_agg_summary_date, cnt_txn_30, amt_sum_30, util_ratio, credit_limit, amt_max_30,
       cash_adv_sum_30, new_payee_cnt_30, days_past_due
FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'
