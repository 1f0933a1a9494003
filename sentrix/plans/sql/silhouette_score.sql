-- Mean silhouette of segment peer groups on standardised cnt_txn_30 and util_ratio (nulls as 0).
WITH s AS (SELECT DISTINCT * FROM feature_snapshot WHERE fc_agg_summary_date = DATE '2020-12-31'),
f AS (SELECT acct_no, lower(trim(segment)) AS g, coalesce(cnt_txn_30, 0) AS x1, coalesce(util_ratio, 0) AS x2 FROM s),
m AS (SELECT avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2 FROM f),
p AS (SELECT acct_no, g,
             CASE WHEN s1 > 0 THEN (x1 - m1) / s1 ELSE 0 END AS z1,
             CASE WHEN s2 > 0 THEN (x2 - m2) / s2 ELSE 0 END AS z2 FROM f, m),
sizes AS (SELECT g, count(*) AS n FROM p GROUP BY g),
d AS (SELECT a.acct_no, a.g AS own, b.g AS other, sum(sqrt((a.z1 - b.z1) ^ 2 + (a.z2 - b.z2) ^ 2)) AS dist
      FROM p a JOIN p b ON a.acct_no <> b.acct_no GROUP BY a.acct_no, a.g, b.g),
ab AS (SELECT d.acct_no,
              max(CASE WHEN d.other = d.own THEN d.dist / (sz.n - 1) END) AS a,
              min(CASE WHEN d.other <> d.own THEN d.dist / sz.n END) AS b,
              max(own_sz.n) AS own_n
       FROM d JOIN sizes sz ON sz.g = d.other JOIN sizes own_sz ON own_sz.g = d.own GROUP BY d.acct_no),
pts AS (SELECT p.acct_no, CASE WHEN ab.own_n IS NULL OR ab.own_n <= 1 OR ab.a IS NULL OR ab.b IS NULL THEN 0
                               WHEN greatest(ab.a, ab.b) = 0 THEN 0
                               ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS sil
        FROM p LEFT JOIN ab ON ab.acct_no = p.acct_no)
SELECT avg(sil) AS silhouette, (SELECT count(*) FROM sizes) AS n_groups FROM pts
