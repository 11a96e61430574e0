WITH known AS (
  SELECT hash, min(firstseen) AS seen FROM blocks WHERE hash IS NOT NULL GROUP BY hash
), links AS (
  SELECT DISTINCT r.txid, k.hash, k.seen
  FROM relations r JOIN known k ON k.hash = r.block WHERE r.txid IS NOT NULL
)
SELECT a.hash AS block_a, b.hash AS block_b, count(*) AS shared_txs,
       epoch_us(any_value(b.seen)) - epoch_us(any_value(a.seen)) AS gap_us
FROM links a JOIN links b ON a.txid = b.txid AND a.hash < b.hash
GROUP BY 1, 2
