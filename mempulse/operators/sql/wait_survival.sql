WITH waits AS (
  SELECT t.*, EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid) AS linked,
         (SELECT min(epoch_us(b.firstseen)) FROM relations r JOIN blocks b ON b.hash = r.block
          WHERE r.txid = t.txid) - epoch_us(t.firstseen) AS wait_us
  FROM txs t WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), hours AS (
  SELECT kind, linked,
         CASE WHEN linked THEN wait_us
              ELSE epoch_us(TIMESTAMP '2026-06-11 00:00:00') - epoch_us(firstseen) END // 3600000000 AS hour
  FROM waits
  WHERE firstseen < TIMESTAMP '2026-06-11 00:00:00' AND (NOT linked OR wait_us > 5)
), grid AS (
  SELECT kind, unnest(range(max(hour) + 1)) AS hour FROM hours GROUP BY kind
), counts AS (
  SELECT g.kind, g.hour, count(*) FILTER (h.hour >= g.hour) AS at_risk,
         count(*) FILTER (h.hour = g.hour AND h.linked) AS mined
  FROM grid g JOIN hours h ON h.kind IS NOT DISTINCT FROM g.kind
  GROUP BY 1, 2
)
SELECT kind, CAST(hour AS INTEGER) AS hour, at_risk, mined,
       product(1 - mined / at_risk) OVER (PARTITION BY kind ORDER BY hour) AS still_waiting
FROM counts
