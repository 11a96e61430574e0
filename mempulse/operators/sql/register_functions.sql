WITH included AS (
  SELECT t.txid, t.kind, t.firstseen, r.block,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), unconfirmed AS (
  SELECT t.kind FROM txs t
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
    AND t.firstseen <> TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR
    AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), mx AS (
  SELECT kind, max(conf_us) AS max_us FROM included WHERE kind IS NOT NULL GROUP BY kind
), hist AS (
  SELECT i.kind, (i.conf_us * 50) // mx.max_us + 1 AS col, count(*) AS count
  FROM included i JOIN mx ON mx.kind = i.kind
  WHERE i.conf_us > 5
  GROUP BY 1, 2
)
SELECT k.kind,
       mx.max_us / 1e6 AS max,
       CAST((SELECT count(*) FROM included i WHERE i.kind = k.kind AND i.conf_us < 5) AS BIGINT) AS leftout,
       CAST((SELECT count(*) FROM included i WHERE i.kind = k.kind AND i.conf_us > 5 AND i.conf_us > mx.max_us) AS BIGINT) AS intail,
       CAST((SELECT count(*) FROM unconfirmed u WHERE u.kind = k.kind) AS BIGINT) AS rightout,
       mx.max_us / 1e6 AS max_conftime,
       CAST((SELECT count(*) FROM hist h WHERE h.kind = k.kind) AS BIGINT) AS buckets,
       CAST((SELECT coalesce(sum(h.count), 0) FROM hist h WHERE h.kind = k.kind) AS BIGINT) AS counted
FROM (SELECT DISTINCT kind FROM txs WHERE kind IS NOT NULL) k LEFT JOIN mx ON mx.kind = k.kind
