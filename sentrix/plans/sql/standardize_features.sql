-- Numeric clustering features of 2020-12-31, zero-filled and standardised with the population deviation.
WITH r AS (SELECT acct_no, coalesce(cnt_txn_30, 0) AS a, coalesce(amt_sum_30, 0) AS b, coalesce(util_ratio, 0) AS c,
                  coalesce(credit_limit, 0) AS d
           FROM (SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31')),
m AS (SELECT avg(a) ma, stddev_pop(a) sa, avg(b) mb, stddev_pop(b) sb, avg(c) mc, stddev_pop(c) sc, avg(d) md, stddev_pop(d) sd FROM r)
SELECT acct_no, CASE WHEN sa > 0 THEN (a - ma) / sa ELSE 0 END AS cnt_txn_30,
       CASE WHEN sb > 0 THEN (b - mb) / sb ELSE 0 END AS amt_sum_30,
       CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0 END AS util_ratio,
       CASE WHEN sd > 0 THEN (d - md) / sd ELSE 0 END AS credit_limit
FROM r, m
