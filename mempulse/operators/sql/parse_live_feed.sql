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
)
SELECT * FROM parsed
