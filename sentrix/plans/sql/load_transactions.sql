-- Valid transactions, one per txn_id.
SELECT DISTINCT txn_id, party_id, txn_ts, posted_ts, txn_type, channel, amount, currency, mcc, counterparty_id, description
FROM party_txn
WHERE txn_id IS NOT NULL AND party_id IS NOT NULL AND txn_ts IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL
  AND NOT (posted_ts < txn_ts)
