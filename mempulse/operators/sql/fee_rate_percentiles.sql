WITH rated AS (
  SELECT t.kind, CAST(t.fee AS DOUBLE) / t.size AS rate
  FROM txs t JOIN relations r ON r.txid = t.txid JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
    AND epoch_us(b.firstseen) - epoch_us(t.firstseen) > 5
    AND t.extra AND t.fee IS NOT NULL AND t.size > 0
), ranked AS (
  SELECT kind, rate, row_number() OVER (PARTITION BY kind ORDER BY rate) AS place,
         count(*) OVER (PARTITION BY kind) AS links
  FROM rated
)
SELECT kind, p AS percentile, links, rate AS fee_rate
FROM ranked, (VALUES (10), (25), (50), (75), (90)) AS asked(p)
WHERE place = (p * links + 99) // 100
