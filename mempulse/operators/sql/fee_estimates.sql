WITH waits AS (
  SELECT t.*, EXISTS (SELECT 1 FROM relations r WHERE r.txid = t.txid) AS linked,
         (SELECT min(epoch_us(b.firstseen)) FROM relations r JOIN blocks b ON b.hash = r.block
          WHERE r.txid = t.txid) - epoch_us(t.firstseen) AS wait_us
  FROM txs t WHERE t.firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
), targets AS (
  SELECT unnest([10, 20, 30, 60, 120, 360, 1440]) AS target_min
), judged AS (
  SELECT target_min, CAST(fee AS DOUBLE) / size AS rate,
         CASE WHEN linked AND wait_us <= CAST(target_min AS BIGINT) * 60000000 THEN 1 ELSE 0 END AS mined
  FROM waits, targets
  WHERE extra AND fee IS NOT NULL AND size > 0 AND (NOT linked OR wait_us > 5)
    AND firstseen <= TIMESTAMP '2026-06-11 00:00:00' - to_minutes(target_min)
), offered AS (
  SELECT target_min, rate, count(*) OVER better AS offers, sum(mined) OVER better AS mined
  FROM judged WINDOW better AS (PARTITION BY target_min ORDER BY rate DESC)
), best AS (
  SELECT target_min, min(rate) AS fee_rate, max(offers) AS offers
  FROM offered WHERE 100 * mined >= 85 * offers GROUP BY target_min
)
SELECT target_min, fee_rate, coalesce(offers, 0) AS offers
FROM targets LEFT JOIN best USING (target_min)
