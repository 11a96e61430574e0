WITH included AS (
  SELECT t.txid, t.kind, t.firstseen, t.size, t.extra, t.priority, t.fee, t.raw, r.block,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), mempool AS (
  SELECT t.* FROM txs t
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR
    AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), forgotten AS (
  SELECT t.* FROM txs t
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
    AND t.firstseen < TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR
    AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), c AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM included WHERE conf_us > 5 GROUP BY kind
), u AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM included WHERE conf_us < 5 GROUP BY kind
), m AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM mempool GROUP BY kind
), f AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM forgotten GROUP BY kind
), counts AS (
  SELECT k.kind,
         COALESCE(f.num, 0) AS forgotten, COALESCE(m.num, 0) AS mempool,
         COALESCE(u.num, 0) AS unseen, COALESCE(c.num, 0) AS confirmed
  FROM (SELECT kind FROM c UNION SELECT kind FROM u UNION SELECT kind FROM m UNION SELECT kind FROM f) k
  LEFT JOIN f ON f.kind IS NOT DISTINCT FROM k.kind
  LEFT JOIN m ON m.kind IS NOT DISTINCT FROM k.kind
  LEFT JOIN u ON u.kind IS NOT DISTINCT FROM k.kind
  LEFT JOIN c ON c.kind IS NOT DISTINCT FROM k.kind
)
SELECT * FROM counts
