WITH included AS (
  SELECT t.kind, t.size, t.fee, t.extra,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), rated AS (
  SELECT kind, conf_us, CASE WHEN size > 0 THEN CAST(fee AS DOUBLE) / size END AS rate
  FROM included WHERE extra AND conf_us IS NOT NULL
), banded AS (
  SELECT kind, conf_us, rate,
         CASE WHEN rate >= 100 THEN 100.0 WHEN rate >= 50 THEN 50.0 WHEN rate >= 20 THEN 20.0
              WHEN rate >= 10 THEN 10.0 WHEN rate >= 5 THEN 5.0 WHEN rate >= 2 THEN 2.0
              WHEN rate >= 1 THEN 1.0 WHEN rate >= 0 THEN 0.0 END AS band_floor,
         CASE WHEN rate >= 100 THEN NULL WHEN rate >= 50 THEN 100.0 WHEN rate >= 20 THEN 50.0
              WHEN rate >= 10 THEN 20.0 WHEN rate >= 5 THEN 10.0 WHEN rate >= 2 THEN 5.0
              WHEN rate >= 1 THEN 2.0 WHEN rate >= 0 THEN 1.0 END AS band_ceil
  FROM rated
)
SELECT kind, CAST(band_floor AS DOUBLE) AS band_floor, CAST(band_ceil AS DOUBLE) AS band_ceil,
       CAST(count(*) AS BIGINT) AS links,
       CAST(sum(conf_us) AS DOUBLE) / count(conf_us) / 1e6 AS avg_wait,
       avg(rate) AS avg_rate
FROM banded
GROUP BY 1, 2, 3
