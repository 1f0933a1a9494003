-- Distinct categorical combinations and label among training parties.
SELECT DISTINCT segment, kyc_status, party_type, bust_out FROM party
WHERE party_id IN (SELECT instance_id FROM train_split WHERE is_in_train = 1)
