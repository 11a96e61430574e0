WITH flat AS (
  SELECT polled_at, txid,
         TRY_CAST(json_extract_string(body, '$."' || txid || '".fee') AS DOUBLE) AS fee,
         TRY_CAST(json_extract_string(body, '$."' || txid || '".startingpriority') AS DOUBLE) AS startingpriority,
         TRY_CAST(json_extract_string(body, '$."' || txid || '".size') AS INTEGER) AS size
  FROM (
    SELECT polled_at, body, unnest(json_keys(body)) AS txid
    FROM mempool_polls
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  ) p
), sightings AS (
  SELECT DISTINCT seq, seen_at, unhex(sha256(unhex(sha256(raw)))) AS txid
  FROM tx_sightings WHERE block_hash IS NULL AND seen_at IS NOT NULL AND raw IS NOT NULL
), pool AS (
  SELECT seq, txid, seen_at, lower(array_to_string(list_reverse(regexp_extract_all(hex(txid), '..')), '')) AS hex FROM sightings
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
)
SELECT seq, txid, extra, fee, priority FROM fees
