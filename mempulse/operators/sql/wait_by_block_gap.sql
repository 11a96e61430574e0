WITH gaps AS (
  SELECT hash,
         epoch_us(firstseen) - epoch_us(lag(firstseen) OVER (ORDER BY firstseen, hash)) AS gap_us
  FROM blocks WHERE firstseen IS NOT NULL
), included AS (
  SELECT t.kind, g.gap_us,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  LEFT JOIN gaps g ON g.hash = b.hash
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), banded AS (
  SELECT kind, conf_us, gap_us, CAST(gap_us AS DOUBLE) / 60000000.0 AS m FROM included
  WHERE conf_us IS NOT NULL
)
SELECT kind,
       CAST(CASE WHEN m >= 40 THEN 40 WHEN m >= 20 THEN 20 WHEN m >= 10 THEN 10 WHEN m >= 5 THEN 5
                 WHEN m >= 2 THEN 2 WHEN m >= 1 THEN 1 WHEN m >= 0 THEN 0 END AS DOUBLE) AS gap_floor_min,
       CAST(CASE WHEN m >= 40 THEN NULL WHEN m >= 20 THEN 40 WHEN m >= 10 THEN 20 WHEN m >= 5 THEN 10
                 WHEN m >= 2 THEN 5 WHEN m >= 1 THEN 2 WHEN m >= 0 THEN 1 END AS DOUBLE) AS gap_ceil_min,
       CAST(count(*) AS BIGINT) AS links,
       CAST(sum(conf_us) AS DOUBLE) / count(*) / 1e6 AS avg_wait,
       CAST(sum(gap_us) AS DOUBLE) / count(gap_us) / 1e6 AS avg_gap
FROM banded
GROUP BY 1, 2, 3
