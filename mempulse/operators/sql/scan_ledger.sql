SELECT 'txs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM txs
UNION ALL SELECT 'tx_features', CAST(count(*) AS BIGINT) FROM tx_features
UNION ALL SELECT 'txouts', CAST(count(*) AS BIGINT) FROM txouts
UNION ALL SELECT 'blocks', CAST(count(*) AS BIGINT) FROM blocks
UNION ALL SELECT 'relations', CAST(count(*) AS BIGINT) FROM relations
