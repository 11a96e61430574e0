WITH s AS (
  SELECT DISTINCT ON (seq) * FROM tx_sightings
), known AS (
  SELECT hash FROM blocks UNION SELECT hash FROM block_sightings
)
SELECT seq, 'missing_seen_at' AS reason FROM s WHERE seen_at IS NULL
UNION ALL SELECT seq, 'missing_raw' FROM s WHERE raw IS NULL
UNION ALL SELECT seq, 'missing_outputs' FROM s WHERE outputs IS NULL
UNION ALL SELECT seq, 'bad_kind' FROM s WHERE kind IS NOT NULL AND kind NOT IN ('pubkeyhash', 'multisig', 'nulldata', 'scripthash', 'pubkey', 'bulletin', 'nonstandard')
UNION ALL SELECT seq, 'unknown_block' FROM s
  WHERE block_hash IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.hash = s.block_hash)
