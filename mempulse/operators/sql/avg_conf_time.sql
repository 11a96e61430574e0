WITH included AS (
  SELECT t.txid, t.kind, t.firstseen, t.size, t.extra, t.priority, t.fee, t.raw, r.block,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
)
SELECT kind, CAST(sum(conf_us) AS DOUBLE) / count(conf_us) / 1e6 AS avg, CAST(count(*) AS BIGINT) AS confirmed
FROM included GROUP BY kind
