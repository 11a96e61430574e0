WITH links AS (
  SELECT block, CAST(count(*) AS BIGINT) AS links FROM relations GROUP BY block
), inside AS (
  SELECT p.block,
         CAST(count(*) AS BIGINT) AS txs,
         CAST(sum(t.size) AS BIGINT) AS bytes,
         CAST(sum(CASE WHEN t.extra THEN t.fee END) AS BIGINT) AS fees,
         CAST(sum(epoch_us(b.firstseen) - epoch_us(t.firstseen)) AS DOUBLE)
           / count(epoch_us(b.firstseen) - epoch_us(t.firstseen)) / 1e6 AS avg_wait
  FROM (SELECT DISTINCT txid, block FROM relations) p
  JOIN txs t ON t.txid = p.txid
  JOIN blocks b ON b.hash = p.block
  GROUP BY p.block
)
SELECT b.hash, b.firstseen,
       coalesce(i.txs, 0) AS txs, coalesce(l.links, 0) AS links,
       i.bytes, i.fees, i.avg_wait
FROM blocks b
LEFT JOIN links l ON l.block = b.hash
LEFT JOIN inside i ON i.block = b.hash
