WITH scripts AS (
  SELECT DISTINCT o.script FROM (SELECT unnest(outputs) AS o FROM tx_sightings) x WHERE o.script IS NOT NULL
)
SELECT script, CASE
      WHEN lower(hex(script)) IS NULL THEN NULL
      WHEN regexp_full_match(lower(hex(script)), '76a914[0-9a-f]{40}88ac') THEN 'pubkeyhash'
      WHEN regexp_full_match(lower(hex(script)), 'a914[0-9a-f]{40}87') THEN 'scripthash'
      WHEN regexp_full_match(lower(hex(script)), '(21[0-9a-f]{66}|41[0-9a-f]{130})ac') THEN 'pubkey'
      WHEN lower(hex(script)) = '6a'
        OR (substr(lower(hex(script)), 1, 2) = '6a' AND TRY_CAST('0x' || substr(lower(hex(script)), 3, 2) AS INTEGER) BETWEEN 1 AND 75 AND length(lower(hex(script))) = 4 + 2 * TRY_CAST('0x' || substr(lower(hex(script)), 3, 2) AS INTEGER))
        OR (substr(lower(hex(script)), 1, 4) = '6a4c' AND length(lower(hex(script))) >= 6 AND length(lower(hex(script))) = 6 + 2 * TRY_CAST('0x' || substr(lower(hex(script)), 5, 2) AS INTEGER)) THEN 'nulldata'
      WHEN regexp_full_match(lower(hex(script)), '(5[1-9a-f]|60)(21[0-9a-f]{66}|41[0-9a-f]{130})+(5[1-9a-f]|60)ae')
        AND TRY_CAST('0x' || substr(lower(hex(script)), length(lower(hex(script))) - 3, 2) AS INTEGER) - 80 = len(regexp_extract_all(substr(lower(hex(script)), 3, greatest(length(lower(hex(script))) - 6, 0)), '21[0-9a-f]{66}|41[0-9a-f]{130}')) THEN 'multisig'
      ELSE 'nonstandard' END AS kind FROM scripts
