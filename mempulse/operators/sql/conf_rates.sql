-- One tally of kind and state; a kind with confirmed links is one row, any other a row per state.
WITH seen AS (
  SELECT t.kind,
         CASE WHEN r.txid IS NULL AND t.firstseen > TIMESTAMP '2026-06-08 00:00:00' THEN 'mempool'
              WHEN r.txid IS NULL AND t.firstseen < TIMESTAMP '2026-06-08 00:00:00' THEN 'forgotten'
              WHEN epoch_us(b.firstseen) - epoch_us(t.firstseen) > 5 THEN 'confirmed'
              WHEN epoch_us(b.firstseen) - epoch_us(t.firstseen) < 5 THEN 'unseen' END AS state
  FROM txs t LEFT JOIN relations r USING (txid) LEFT JOIN blocks b ON b.hash = r.block
  WHERE t.firstseen > TIMESTAMP '2026-06-04 00:00:00'
), tally AS (
  SELECT kind, state, count(*) AS n,
         kind IS NOT NULL AND bool_or(state = 'confirmed') OVER (PARTITION BY kind) AS together
  FROM seen WHERE state IS NOT NULL GROUP BY kind, state
)
SELECT kind,
       max(n) FILTER (state = 'forgotten') AS forgotten, max(n) FILTER (state = 'mempool') AS mempool,
       max(n) FILTER (state = 'unseen') AS unseen, max(n) FILTER (state = 'confirmed') AS confirmed
FROM tally
GROUP BY kind, CASE WHEN NOT together THEN state END
