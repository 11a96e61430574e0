SELECT DISTINCT kind FROM txs
