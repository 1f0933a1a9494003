WITH snaps AS (
    SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date >= DATE '2020-06-30'
), long AS (
    SELECT fc_agg_summary_date AS d, unnest([
        {f: 'cnt_txn_30', x: cnt_txn_30, s: NULL}, {f: 'amt_sum_30', x: amt_sum_30, s: NULL},
        {f: 'amt_max_30', x: amt_max_30, s: NULL}, {f: 'cash_adv_sum_30', x: cash_adv_sum_30, s: NULL},
        {f: 'pay_sum_30', x: pay_sum_30, s: NULL}, {f: 'util_ratio', x: util_ratio, s: NULL},
        {f: 'pay_ratio', x: pay_ratio, s: NULL}, {f: 'days_past_due', x: days_past_due, s: NULL},
        {f: 'new_payee_cnt_30', x: new_payee_cnt_30, s: NULL}, {f: 'credit_limit', x: credit_limit, s: NULL},
        {f: 'product_code', x: NULL, s: lower(trim(product_code))}, {f: 'segment', x: NULL, s: lower(trim(segment))}],
        recursive := true)
    FROM snaps
), counts AS (
    SELECT d, f, x, s, x IS NULL AND s IS NULL AS missing, count(*) AS n FROM long
    WHERE f IN (SELECT column_name FROM feature_catalog WHERE model_id = 201 AND model_version = 1 AND ml_type = 2)
    GROUP BY ALL
), merged AS (
    SELECT as_of_date, f, x, s, missing, sum(now) AS now, sum(base) AS base FROM (
        SELECT d AS as_of_date, f, x, s, missing, n AS now, 0 AS base FROM counts WHERE d > DATE '2020-06-30'
        UNION ALL
        SELECT later.d, f, x, s, missing, 0, n FROM counts, (SELECT DISTINCT d FROM counts WHERE d > DATE '2020-06-30') later
        WHERE counts.d = DATE '2020-06-30')
    GROUP BY ALL
), sizes AS (
    SELECT as_of_date, f, coalesce(sum(now) FILTER (missing), 0) / sum(now) AS null_share,
           sum(now) FILTER (NOT missing) AS n, sum(base) FILTER (NOT missing) AS b
    FROM merged GROUP BY ALL
), gaps AS (
    SELECT as_of_date, f, s, abs(now / n - base / b) AS apart,
           abs(sum(now) OVER (PARTITION BY as_of_date, f ORDER BY x) / n
               - sum(base) OVER (PARTITION BY as_of_date, f ORDER BY x) / b) AS apart_upto
    FROM merged JOIN sizes USING (as_of_date, f) WHERE NOT missing AND n > 0 AND b > 0
)
SELECT as_of_date, f AS feature, CASE WHEN count(s) > 0 THEN sum(apart) / 2 ELSE max(apart_upto) END AS drift,
       any_value(null_share) AS null_share
FROM sizes LEFT JOIN gaps USING (as_of_date, f) GROUP BY as_of_date, f
