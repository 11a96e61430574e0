SELECT hash, firstseen, prevhash FROM blocks
UNION ALL
SELECT hash, min(seen_at) AS firstseen, CAST(NULL AS BLOB) AS prevhash
FROM block_sightings b
WHERE NOT EXISTS (SELECT 1 FROM blocks s WHERE s.hash = b.hash)
GROUP BY hash
