WITH s AS (
  SELECT DISTINCT ON (seq) * FROM tx_sightings
), known AS (
  SELECT hash FROM blocks UNION SELECT hash FROM block_sightings
), judged AS (
  SELECT s.*, unhex(sha256(unhex(sha256(s.raw)))) AS txid,
         s.seen_at IS NOT NULL AND s.raw IS NOT NULL AND s.outputs IS NOT NULL
         AND (s.kind IS NULL OR s.kind IN ('pubkeyhash', 'multisig', 'nulldata', 'scripthash', 'pubkey', 'bulletin', 'nonstandard'))
         AND (s.block_hash IS NULL OR EXISTS (SELECT 1 FROM known k WHERE k.hash = s.block_hash)) AS ok
  FROM s
), valid AS (
  SELECT * FROM judged WHERE ok
), winners AS (
  SELECT DISTINCT ON (txid) * FROM valid ORDER BY txid, seen_at, seq
), flat AS (
  SELECT polled_at, txid,
         TRY_CAST(json_extract_string(body, '$."' || txid || '".fee') AS DOUBLE) AS fee,
         TRY_CAST(json_extract_string(body, '$."' || txid || '".startingpriority') AS DOUBLE) AS startingpriority,
         TRY_CAST(json_extract_string(body, '$."' || txid || '".size') AS INTEGER) AS size
  FROM (
    SELECT polled_at, body, unnest(json_keys(body)) AS txid
    FROM mempool_polls
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  ) p
), fresh AS (
  SELECT * FROM winners w WHERE NOT EXISTS (SELECT 1 FROM txs x WHERE x.txid = w.txid)
), fresh_pool AS (
  SELECT * FROM fresh WHERE block_hash IS NULL
), pool AS (
  SELECT seq, txid, seen_at, lower(array_to_string(list_reverse(regexp_extract_all(hex(txid), '..')), '')) AS hex FROM fresh_pool
), matches AS (
  SELECT pool.seq, CAST(round(flat.fee * 100000000) AS BIGINT) AS fee, flat.startingpriority AS priority,
         row_number() OVER (PARTITION BY pool.seq ORDER BY flat.polled_at, flat.fee NULLS FIRST, flat.startingpriority NULLS FIRST) AS rn
  FROM pool JOIN flat ON flat.txid = pool.hex
   AND flat.polled_at >= pool.seen_at AND flat.polled_at <= pool.seen_at + INTERVAL 250 MILLISECOND
), fees AS (
  SELECT pool.seq, pool.txid, m.seq IS NOT NULL AS extra,
         CASE WHEN m.seq IS NULL THEN 0 ELSE m.fee END AS fee,
         CASE WHEN m.seq IS NULL THEN 0.0 ELSE m.priority END AS priority
  FROM pool LEFT JOIN matches m ON m.seq = pool.seq AND m.rn = 1
), c AS (
  SELECT w.txid,
         CAST(count_if(o.kind = 'nonstandard') AS INTEGER) AS nonstandard,
         CAST(count_if(o.kind = 'pubkey') AS INTEGER) AS pubkey,
         CAST(count_if(o.kind = 'pubkeyhash') AS INTEGER) AS pubkeyhash,
         CAST(count_if(o.kind = 'scripthash') AS INTEGER) AS scripthash,
         CAST(count_if(o.kind = 'multisig') AS INTEGER) AS multisig,
         CAST(count_if(o.kind = 'nulldata') AS INTEGER) AS nulldata
  FROM fresh w LEFT JOIN (SELECT w.txid, CAST(i - 1 AS INTEGER) AS vout, w.outputs[i].val AS val, w.outputs[i].script AS script,
         CASE
      WHEN lower(hex(w.outputs[i].script)) IS NULL THEN NULL
      WHEN regexp_full_match(lower(hex(w.outputs[i].script)), '76a914[0-9a-f]{40}88ac') THEN 'pubkeyhash'
      WHEN regexp_full_match(lower(hex(w.outputs[i].script)), 'a914[0-9a-f]{40}87') THEN 'scripthash'
      WHEN regexp_full_match(lower(hex(w.outputs[i].script)), '(21[0-9a-f]{66}|41[0-9a-f]{130})ac') THEN 'pubkey'
      WHEN lower(hex(w.outputs[i].script)) = '6a'
        OR (substr(lower(hex(w.outputs[i].script)), 1, 2) = '6a' AND TRY_CAST('0x' || substr(lower(hex(w.outputs[i].script)), 3, 2) AS INTEGER) BETWEEN 1 AND 75 AND length(lower(hex(w.outputs[i].script))) = 4 + 2 * TRY_CAST('0x' || substr(lower(hex(w.outputs[i].script)), 3, 2) AS INTEGER))
        OR (substr(lower(hex(w.outputs[i].script)), 1, 4) = '6a4c' AND length(lower(hex(w.outputs[i].script))) >= 6 AND length(lower(hex(w.outputs[i].script))) = 6 + 2 * TRY_CAST('0x' || substr(lower(hex(w.outputs[i].script)), 5, 2) AS INTEGER)) THEN 'nulldata'
      WHEN regexp_full_match(lower(hex(w.outputs[i].script)), '(5[1-9a-f]|60)(21[0-9a-f]{66}|41[0-9a-f]{130})+(5[1-9a-f]|60)ae')
        AND TRY_CAST('0x' || substr(lower(hex(w.outputs[i].script)), length(lower(hex(w.outputs[i].script))) - 3, 2) AS INTEGER) - 80 = len(regexp_extract_all(substr(lower(hex(w.outputs[i].script)), 3, greatest(length(lower(hex(w.outputs[i].script))) - 6, 0)), '21[0-9a-f]{66}|41[0-9a-f]{130}')) THEN 'multisig'
      ELSE 'nonstandard' END AS kind
  FROM fresh w, unnest(generate_series(1, len(w.outputs))) AS g(i)) o ON o.txid = w.txid
  GROUP BY w.txid
)
SELECT * FROM txs
UNION ALL
SELECT f.txid, COALESCE(f.kind, CASE WHEN c.nonstandard > 0 THEN 'nonstandard' WHEN c.nulldata > 0 THEN 'nulldata'
              WHEN c.multisig > 0 THEN 'multisig' WHEN c.scripthash > 0 THEN 'scripthash'
              WHEN c.pubkey > 0 THEN 'pubkey' ELSE 'pubkeyhash' END) AS kind, f.seen_at AS firstseen,
       CAST(octet_length(f.raw) AS INTEGER) AS size,
       fees.extra, fees.priority, fees.fee, f.raw
FROM fresh f JOIN c ON c.txid = f.txid LEFT JOIN fees ON fees.seq = f.seq
