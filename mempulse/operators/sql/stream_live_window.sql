WITH parsed AS (
  SELECT received_at,
         json_extract_string(line, '$.type') AS type,
         json_extract_string(line, '$.txid') AS txid,
         json_extract_string(line, '$.hash') AS hash,
         json_extract_string(line, '$.kind') AS kind,
         TRY_CAST(json_extract_string(line, '$.size') AS DOUBLE) AS size,
         CAST(TRY_CAST(json_extract_string(line, '$.time') AS TIMESTAMPTZ) AS TIMESTAMP) AS time
  FROM live_messages
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), ev AS (
  SELECT type, kind,
         CASE WHEN size < 350 THEN 'small' WHEN size < 10000 THEN 'avg' WHEN size >= 10000 THEN 'large' END AS size_band,
         epoch_us(time) // 15000000 * 15000000 AS last_start
  FROM parsed WHERE type IN ('tx', 'block') AND time IS NOT NULL
)
SELECT make_timestamp(last_start - k * 15000000) AS window_start,
       make_timestamp(last_start - k * 15000000 + 60000000) AS window_end,
       type, kind, size_band, CAST(count(*) AS BIGINT) AS count
FROM ev, range(4) AS r(k)
GROUP BY 1, 2, 3, 4, 5
