WITH lw AS (
  SELECT * FROM txs WHERE firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), inc AS (
  SELECT t.kind, t.firstseen, epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM lw t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
), unlinked AS (
  SELECT t.kind, t.firstseen FROM lw t
  WHERE NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), labelled AS (
  SELECT kind, firstseen,
         CASE WHEN conf_us < 5 THEN 'unseen' WHEN conf_us > 5 THEN 'confirmed' END AS state
  FROM inc
  UNION ALL
  SELECT kind, firstseen,
         CASE WHEN firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR THEN 'mempool'
              WHEN firstseen < TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR THEN 'forgotten' END
  FROM unlinked
)
SELECT CAST(firstseen AS DATE) AS day, kind,
       CAST(count_if(state = 'forgotten') AS BIGINT) AS forgotten,
       CAST(count_if(state = 'mempool') AS BIGINT) AS mempool,
       CAST(count_if(state = 'unseen') AS BIGINT) AS unseen,
       CAST(count_if(state = 'confirmed') AS BIGINT) AS confirmed
FROM labelled
GROUP BY 1, 2
HAVING count(state) > 0
