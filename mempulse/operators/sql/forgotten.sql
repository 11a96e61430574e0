SELECT t.* FROM txs t
WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
  AND t.firstseen < TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR
  AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
