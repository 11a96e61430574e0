SELECT DISTINCT seq, seen_at, block_hash, block_hash IS NOT NULL AS in_block,
       unhex(sha256(unhex(sha256(raw)))) AS txid, kind, CAST(len(outputs) AS INTEGER) AS n_outputs
FROM tx_sightings
