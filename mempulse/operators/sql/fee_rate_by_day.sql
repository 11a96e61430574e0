WITH included AS (
  SELECT t.kind, t.firstseen, t.size, t.fee, t.extra,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
)
SELECT CAST(firstseen AS DATE) AS day, kind,
       CAST(count(*) AS BIGINT) AS links,
       avg(CAST(fee AS DOUBLE) / size) AS avg_rate,
       CAST(sum(conf_us) AS DOUBLE) / count(*) / 1e6 AS avg_wait
FROM included
WHERE extra AND size > 0 AND fee IS NOT NULL AND conf_us IS NOT NULL
GROUP BY 1, 2
