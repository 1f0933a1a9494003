-- Per party and 2020 month end: transactions with event date in (as_of - 30 days, as_of], zero-filled.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM party_txn),
d AS (SELECT CAST(last_day(make_date(2020, m, 1)) AS DATE) AS as_of_date FROM range(1, 13) r(m)),
g AS (SELECT DISTINCT party_id, as_of_date FROM party, d),
a AS (SELECT t.party_id, d.as_of_date, count(*) AS c, sum(amount) AS s, max(amount) AS mx,
             sum(CASE WHEN txn_type = 'cash_advance' THEN amount ELSE 0 END) AS ca
      FROM t JOIN d ON CAST(t.txn_ts AS DATE) > d.as_of_date - INTERVAL 30 DAY AND CAST(t.txn_ts AS DATE) <= d.as_of_date
      GROUP BY ALL)
SELECT g.party_id, g.as_of_date, coalesce(c, 0) AS txn_count, coalesce(s, 0) AS amount_sum,
       coalesce(mx, 0) AS amount_max, coalesce(ca, 0) AS cash_advance_sum
FROM g LEFT JOIN a USING (party_id, as_of_date)
