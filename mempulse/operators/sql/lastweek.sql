SELECT * FROM txs
WHERE firstseen > TIMESTAMP '2026-06-11 00:00:00' - INTERVAL 7 DAY
