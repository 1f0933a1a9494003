WITH months AS (
    SELECT CAST(last_day(make_date(2020, CAST(m AS INTEGER), 1)) AS DATE) AS as_of_date FROM range(1, 13) t(m)
), windowed AS (
    SELECT t.party_id, m.as_of_date, t.amount, t.txn_type, CAST(t.posted_ts AS DATE) > m.as_of_date + 3 AS late
    FROM (SELECT DISTINCT ON (txn_id) * FROM party_txn) t
    JOIN months m ON CAST(t.txn_ts AS DATE) <= m.as_of_date AND CAST(t.txn_ts AS DATE) > m.as_of_date - 30
    WHERE t.party_id IN (SELECT party_id FROM party)
)
SELECT party_id, as_of_date, count(*) FILTER (late) AS late_count, coalesce(sum(amount) FILTER (NOT late), 0) AS first_amount_sum,
       count(*) AS txn_count, sum(amount) AS amount_sum, max(amount) AS amount_max,
       coalesce(sum(amount) FILTER (txn_type = 'cash_advance'), 0) AS cash_advance_sum
FROM windowed GROUP BY party_id, as_of_date HAVING count(*) FILTER (late) > 0
