WITH included AS (
SELECT t.txid, t.kind, t.firstseen, t.size, t.extra, t.priority, t.fee, t.raw, r.block,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), bad AS (
  SELECT DISTINCT txid FROM included WHERE conf_us < 0
), purged AS (
  SELECT r.txid, r.block FROM relations r
  WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.txid = r.txid)
), still_bad AS (
  SELECT DISTINCT t.txid
  FROM txs t JOIN purged p ON p.txid = t.txid JOIN blocks b ON b.hash = p.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
    AND epoch_us(b.firstseen) - epoch_us(t.firstseen) < 0
)
SELECT t.* FROM txs t WHERE NOT EXISTS (SELECT 1 FROM still_bad s WHERE s.txid = t.txid)
