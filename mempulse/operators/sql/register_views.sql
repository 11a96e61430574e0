WITH included AS (
  SELECT t.txid, t.kind, t.firstseen, t.size, t.extra, t.priority, t.fee, t.raw, r.block,
         epoch_us(b.firstseen) - epoch_us(t.firstseen) AS conf_us
  FROM txs t
  JOIN relations r ON r.txid = t.txid
  JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), lastweek AS (
  SELECT * FROM txs WHERE firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), mempool AS (
  SELECT t.* FROM txs t
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR
    AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), forgotten AS (
  SELECT t.* FROM txs t
  WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
    AND t.firstseen < TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 72 HOUR
    AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid)
), a AS (
  SELECT kind, CAST(sum(conf_us) AS DOUBLE) / count(conf_us) / 1e6 AS avg FROM included GROUP BY kind
), f AS (
  SELECT kind, avg(fee) AS avg FROM included WHERE extra GROUP BY kind
), summary AS (
  SELECT COALESCE(a.kind, f.kind) AS kind FROM a FULL JOIN f ON f.kind = a.kind
), sc AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM included WHERE conf_us > 5 GROUP BY kind
), su AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM included WHERE conf_us < 5 GROUP BY kind
), sm AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM mempool GROUP BY kind
), sf AS (
  SELECT kind, CAST(count(*) AS BIGINT) AS num FROM forgotten GROUP BY kind
), conf_rates AS (
  SELECT COALESCE(sc.kind, su.kind, sm.kind, sf.kind) AS kind
  FROM sc
  FULL JOIN su ON sc.kind = su.kind
  FULL JOIN sm ON sc.kind = sm.kind
  FULL JOIN sf ON sc.kind = sf.kind
)
SELECT 'txs' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM txs
UNION ALL SELECT 'tx_features', CAST(count(*) AS BIGINT) FROM tx_features
UNION ALL SELECT 'txouts', CAST(count(*) AS BIGINT) FROM txouts
UNION ALL SELECT 'blocks', CAST(count(*) AS BIGINT) FROM blocks
UNION ALL SELECT 'relations', CAST(count(*) AS BIGINT) FROM relations
UNION ALL SELECT 'lastweek', CAST(count(*) AS BIGINT) FROM lastweek
UNION ALL SELECT 'mempool', CAST(count(*) AS BIGINT) FROM mempool
UNION ALL SELECT 'forgotten', CAST(count(*) AS BIGINT) FROM forgotten
UNION ALL SELECT 'included', CAST(count(*) AS BIGINT) FROM included
UNION ALL SELECT 'unseen', CAST(count(*) AS BIGINT) FROM included WHERE conf_us < 5
UNION ALL SELECT 'confirmed', CAST(count(*) AS BIGINT) FROM included WHERE conf_us > 5
UNION ALL SELECT 'avg_conf_time', CAST(count(*) AS BIGINT) FROM a
UNION ALL SELECT 'avg_fee', CAST(count(*) AS BIGINT) FROM f
UNION ALL SELECT 'summary', CAST(count(*) AS BIGINT) FROM summary
UNION ALL SELECT 'conf_rates', CAST(count(*) AS BIGINT) FROM conf_rates
