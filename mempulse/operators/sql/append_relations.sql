WITH s AS (
  SELECT DISTINCT ON (seq) * FROM tx_sightings
), known AS (
  SELECT hash FROM blocks UNION SELECT hash FROM block_sightings
), judged AS (
  SELECT s.*, unhex(sha256(unhex(sha256(s.raw)))) AS txid,
         s.seen_at IS NOT NULL AND s.raw IS NOT NULL AND s.outputs IS NOT NULL
         AND (s.kind IS NULL OR s.kind IN ('pubkeyhash', 'multisig', 'nulldata', 'scripthash', 'pubkey', 'bulletin', 'nonstandard'))
         AND (s.block_hash IS NULL OR EXISTS (SELECT 1 FROM known k WHERE k.hash = s.block_hash)) AS ok
  FROM s
), valid AS (
  SELECT * FROM judged WHERE ok
)
SELECT txid, block FROM relations
UNION ALL
SELECT txid, block_hash AS block FROM valid WHERE block_hash IS NOT NULL
