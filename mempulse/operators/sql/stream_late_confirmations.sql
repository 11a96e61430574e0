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
), winners AS (
  SELECT DISTINCT ON (txid) * FROM valid ORDER BY txid, seen_at, seq
), cands AS (
  SELECT t.txid, t.firstseen FROM txs t WHERE NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), late AS (
  SELECT DISTINCT ON (v.txid) v.txid, v.block_hash AS block
  FROM valid v JOIN cands c ON c.txid = v.txid
  WHERE v.block_hash IS NOT NULL
  ORDER BY v.txid, v.seen_at, v.seq
), merged_blocks AS (
  SELECT hash, firstseen FROM blocks
  UNION ALL
  SELECT hash, min(seen_at) FROM block_sightings b
  WHERE NOT EXISTS (SELECT 1 FROM blocks s WHERE s.hash = b.hash) GROUP BY hash
), states AS (
  SELECT txid, CASE
    WHEN firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR THEN 'mempool'
    WHEN firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
     AND firstseen < TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR THEN 'forgotten' END AS state_before
  FROM cands
)
SELECT l.txid, l.block, epoch_us(b.firstseen) - epoch_us(c.firstseen) AS conf_us, s.state_before
FROM late l JOIN cands c ON c.txid = l.txid
LEFT JOIN merged_blocks b ON b.hash = l.block
LEFT JOIN states s ON s.txid = l.txid
