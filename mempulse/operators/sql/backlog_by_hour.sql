WITH ends AS (
  SELECT r.txid, min(b.firstseen) AS end_ts
  FROM (SELECT DISTINCT txid, block FROM relations) r
  LEFT JOIN blocks b ON b.hash = r.block
  GROUP BY r.txid
), tx AS (
  SELECT t.kind, t.firstseen,
         CASE WHEN e.end_ts IS NULL OR e.end_ts > t.firstseen + INTERVAL 72 HOUR
              THEN t.firstseen + INTERVAL 72 HOUR ELSE e.end_ts END AS stop
  FROM txs t LEFT JOIN ends e ON e.txid = t.txid
  WHERE t.firstseen > TIMESTAMP '2026-06-04 00:00:00' - INTERVAL 72 HOUR
    AND t.firstseen <= TIMESTAMP '2026-06-11 00:00:00'
    AND NOT (e.txid IS NOT NULL AND e.end_ts IS NULL)
), live AS (
  SELECT * FROM tx WHERE stop > firstseen
), grid AS (
  SELECT kind, unnest(range(0, 169)) AS k FROM (SELECT DISTINCT kind FROM live)
)
SELECT TIMESTAMP '2026-06-04 00:00:00' + to_hours(CAST(g.k AS BIGINT)) AS hour, g.kind,
       CAST(count(l.firstseen) AS BIGINT) AS waiting
FROM grid g
LEFT JOIN live l
  ON l.kind IS NOT DISTINCT FROM g.kind
 AND l.firstseen <= TIMESTAMP '2026-06-04 00:00:00' + to_hours(CAST(g.k AS BIGINT))
 AND TIMESTAMP '2026-06-04 00:00:00' + to_hours(CAST(g.k AS BIGINT)) < l.stop
GROUP BY 1, 2
