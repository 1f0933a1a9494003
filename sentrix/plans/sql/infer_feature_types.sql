-- Numeric when every non-null value reads as a number, else categorical.
WITH u AS (
  UNPIVOT (SELECT * EXCLUDE (acct_no, fc_agg_summary_date) REPLACE (
             CAST(cnt_txn_30 AS VARCHAR) AS cnt_txn_30, CAST(amt_sum_30 AS VARCHAR) AS amt_sum_30,
             CAST(amt_max_30 AS VARCHAR) AS amt_max_30, CAST(cash_adv_sum_30 AS VARCHAR) AS cash_adv_sum_30,
             CAST(pay_sum_30 AS VARCHAR) AS pay_sum_30, CAST(util_ratio AS VARCHAR) AS util_ratio,
             CAST(pay_ratio AS VARCHAR) AS pay_ratio, CAST(days_past_due AS VARCHAR) AS days_past_due,
             CAST(new_payee_cnt_30 AS VARCHAR) AS new_payee_cnt_30, CAST(credit_limit AS VARCHAR) AS credit_limit)
           FROM feature_snapshot)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, CASE WHEN count(*) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric' ELSE 'categorical' END AS ds_type
FROM u GROUP BY column_name
