SELECT t.txid, CASE WHEN c.nonstandard > 0 THEN 'nonstandard' WHEN c.nulldata > 0 THEN 'nulldata'
              WHEN c.multisig > 0 THEN 'multisig' WHEN c.scripthash > 0 THEN 'scripthash'
              WHEN c.pubkey > 0 THEN 'pubkey' ELSE 'pubkeyhash' END AS kind
FROM txs t LEFT JOIN tx_features c ON c.txid = t.txid
