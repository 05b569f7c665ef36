SELECT panel, line_no, obs_date AS date,
       CASE WHEN NOT isfinite(active_addresses) AND NOT isinf(active_addresses) THEN NULL ELSE active_addresses END AS active_addresses,
       CASE WHEN NOT isfinite(chain_usd) AND NOT isinf(chain_usd) THEN NULL ELSE chain_usd END AS chain_usd
FROM onchain_files WHERE file_name = 'onchain_backfill.csv' AND obs_date IS NOT NULL
