SELECT DISTINCT unhex(sha256(unhex(sha256(raw)))) AS txid,
       lower(array_to_string(list_reverse(regexp_extract_all(hex(unhex(sha256(unhex(sha256(raw))))), '..')), '')) AS txid_hex,
       CAST(octet_length(raw) AS INTEGER) AS size
FROM tx_sightings WHERE raw IS NOT NULL
