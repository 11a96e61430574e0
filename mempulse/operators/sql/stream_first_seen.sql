SELECT DISTINCT ON (txid) txid, seq, seen_at, block_hash, kind
FROM (SELECT unhex(sha256(unhex(sha256(raw)))) AS txid, seq, seen_at, block_hash, kind
      FROM tx_sightings WHERE raw IS NOT NULL AND seen_at IS NOT NULL) s
ORDER BY txid, seq
