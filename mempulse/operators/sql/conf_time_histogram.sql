WITH included AS (
  SELECT t.txid, t.kind, t.firstseen, t.size, t.extra, t.priority, t.fee, t.raw, r.block,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), mx AS (
  SELECT kind, max(conf_us) AS max_us FROM included WHERE kind IS NOT NULL GROUP BY kind
), hist AS (
  SELECT i.kind, CAST((i.conf_us * 50) // mx.max_us + 1 AS INTEGER) AS col, CAST(count(*) AS BIGINT) AS count
  FROM included i JOIN mx ON mx.kind = i.kind
  WHERE i.conf_us > 5
  GROUP BY 1, 2
)
SELECT * FROM hist
