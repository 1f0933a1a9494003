-- Valid parties with a normalised segment key.
SELECT party_id, segment, lower(regexp_replace(segment, '^\s+|\s+$', '', 'g')) AS segment_key, country, open_date,
       credit_limit, bust_out
FROM party
WHERE party_id IS NOT NULL AND open_date IS NOT NULL
  AND party_id IN (SELECT party_id FROM party GROUP BY party_id HAVING count(*) = 1)
