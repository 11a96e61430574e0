WITH counted AS (
  SELECT txid, kind, count(*) AS n FROM txouts GROUP BY ALL
), findings AS (
  SELECT 'txs' AS table_name, 'key' AS rule, count(*) AS violations FROM txs WHERE txid IN (SELECT txid FROM txs GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'tx_features', 'key', count(*) FROM tx_features WHERE txid IN (SELECT txid FROM tx_features GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'txouts', 'key', count(*) FROM txouts WHERE (txid, vout) IN (SELECT (txid, vout) FROM txouts GROUP BY txid, vout HAVING count(*) > 1)
  UNION ALL
  SELECT 'blocks', 'key', count(*) FROM blocks WHERE hash IN (SELECT hash FROM blocks GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'txs', 'kind', count(*) FROM txs
  WHERE kind NOT IN ('pubkeyhash', 'multisig', 'nulldata', 'scripthash', 'pubkey', 'bulletin', 'nonstandard')
  UNION ALL
  SELECT 'txouts', 'kind', count(*) FROM txouts
  WHERE kind NOT IN ('pubkeyhash', 'multisig', 'nulldata', 'scripthash', 'pubkey', 'bulletin', 'nonstandard')
  UNION ALL
  SELECT 'tx_features', 'reference', count(*) FROM tx_features f WHERE txid IS NOT NULL AND NOT EXISTS (FROM txs WHERE txs.txid = f.txid)
  UNION ALL
  SELECT 'txouts', 'reference', count(*) FROM txouts o WHERE txid IS NOT NULL AND NOT EXISTS (FROM txs WHERE txs.txid = o.txid)
  UNION ALL
  SELECT 'relations', 'reference', count(*) FROM relations r
  WHERE (txid IS NOT NULL AND NOT EXISTS (FROM txs WHERE txs.txid = r.txid))
     OR (block IS NOT NULL AND NOT EXISTS (FROM blocks WHERE blocks.hash = r.block))
  UNION ALL
  SELECT 'txs', 'features', count(*) FROM txs WHERE NOT EXISTS (FROM tx_features f WHERE f.txid = txs.txid)
  UNION ALL
  SELECT 'txs', 'raw', count(*) FROM txs
  WHERE raw IS NOT NULL AND (unhex(sha256(unhex(sha256(raw)))) IS DISTINCT FROM txid OR coalesce(octet_length(raw) <> size, false))
  UNION ALL
  SELECT 'txs', 'fee', count(*) FROM txs
  WHERE CASE WHEN extra THEN fee IS NULL OR priority IS NULL
             WHEN NOT extra THEN fee IS DISTINCT FROM 0 OR priority IS DISTINCT FROM 0
             ELSE fee IS NOT NULL OR priority IS NOT NULL END
  UNION ALL
  SELECT 'tx_features', 'outputs', count(*) FROM tx_features f
  WHERE EXISTS (
    SELECT 1 FROM (VALUES ('nonstandard', f.nonstandard), ('pubkey', f.pubkey), ('pubkeyhash', f.pubkeyhash),
                          ('scripthash', f.scripthash), ('multisig', f.multisig), ('nulldata', f.nulldata)) v(kind, n)
    LEFT JOIN counted c ON c.txid = f.txid AND c.kind = v.kind
    WHERE coalesce(v.n, 0) <> coalesce(c.n, 0)
  )
), sizes AS (
  SELECT 'txs' AS table_name, count(*) AS checked FROM txs
  UNION ALL SELECT 'tx_features', count(*) FROM tx_features
  UNION ALL SELECT 'txouts', count(*) FROM txouts
  UNION ALL SELECT 'blocks', count(*) FROM blocks
  UNION ALL SELECT 'relations', count(*) FROM relations
)
SELECT table_name, rule, checked, violations FROM findings JOIN sizes USING (table_name)
