WITH dtx AS (
  SELECT DISTINCT ON (txid) txid, outputs
  FROM (SELECT unhex(sha256(unhex(sha256(raw)))) AS txid, outputs FROM tx_sightings
        WHERE raw IS NOT NULL AND outputs IS NOT NULL) t
)
SELECT w.txid, CAST(i - 1 AS INTEGER) AS vout, w.outputs[i].val AS val, w.outputs[i].script AS script,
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
  FROM dtx w, unnest(generate_series(1, len(w.outputs))) AS g(i)
