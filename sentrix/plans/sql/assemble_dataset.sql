-- Training view of feature set aml_superv_01 on 2020-12-31.
SELECT p.party_id, p.bust_out, p.credit_limit AS feat3, p.annual_income AS feat4, p.risk_rating AS feat5,
       p.segment AS feat6, p.kyc_status AS feat7, s.cnt_txn_30 AS feat9, s.amt_sum_30 AS feat10,
       s.cash_adv_sum_30 AS feat12, s.util_ratio AS feat13, s.days_past_due AS feat15, s.new_payee_cnt_30 AS feat16,
       s.product_code AS feat17
FROM party p
JOIN (SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31') s ON p.party_id = s.acct_no
JOIN train_split t ON p.party_id = t.instance_id AND t.is_in_train = 1
