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
)
SELECT polled_at, txid, CAST(round(fee * 100000000) AS BIGINT) AS fee_sat FROM flat WHERE fee IS NOT NULL
