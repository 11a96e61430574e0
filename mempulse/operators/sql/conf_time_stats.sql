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
), mx AS (
  SELECT kind, max(conf_us) AS max_us FROM included WHERE kind IS NOT NULL GROUP BY kind
), stats AS (
  SELECT k.kind, mx.max_us / 1e6 AS max,
         CAST((SELECT count(*) FROM included i WHERE i.kind = k.kind AND i.conf_us < 5) AS BIGINT) AS leftout,
         CAST((SELECT count(*) FROM included i WHERE i.kind = k.kind AND i.conf_us > 5 AND i.conf_us > mx.max_us) AS BIGINT) AS intail,
         CAST((SELECT count(*) FROM (SELECT * FROM mempool UNION ALL SELECT * FROM forgotten) x
               WHERE x.kind = k.kind) AS BIGINT) AS rightout
  FROM (SELECT DISTINCT kind FROM txs WHERE kind IS NOT NULL) k LEFT JOIN mx ON mx.kind = k.kind
)
SELECT * FROM stats
