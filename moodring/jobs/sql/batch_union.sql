SELECT panel, 'market' AS source, file_name, line_no, obs_date AS date, 'price_index' AS metric, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS value FROM market_files WHERE obs_date IS NOT NULL
UNION ALL
SELECT panel, 'market' AS source, file_name, line_no, obs_date AS date, 'dollar_volume' AS metric, CASE WHEN NOT isfinite(dollar_volume) AND NOT isinf(dollar_volume) THEN NULL ELSE dollar_volume END AS value FROM market_files WHERE obs_date IS NOT NULL
UNION ALL
SELECT panel, 'market' AS source, file_name, line_no, obs_date AS date, 'total_market_cap' AS metric, CASE WHEN NOT isfinite(total_market_cap) AND NOT isinf(total_market_cap) THEN NULL ELSE total_market_cap END AS value FROM market_files WHERE obs_date IS NOT NULL
UNION ALL
SELECT panel, 'onchain' AS source, file_name, line_no, obs_date AS date, 'active_addresses' AS metric, CASE WHEN NOT isfinite(active_addresses) AND NOT isinf(active_addresses) THEN NULL ELSE active_addresses END AS value FROM onchain_files WHERE obs_date IS NOT NULL
UNION ALL
SELECT panel, 'onchain' AS source, file_name, line_no, obs_date AS date, 'chain_usd' AS metric, CASE WHEN NOT isfinite(chain_usd) AND NOT isinf(chain_usd) THEN NULL ELSE chain_usd END AS value FROM onchain_files WHERE obs_date IS NOT NULL
UNION ALL
SELECT panel, 'interest' AS source, file_name, line_no, obs_date AS date, 'search_interest' AS metric, CASE WHEN NOT isfinite(search_interest) AND NOT isinf(search_interest) THEN NULL ELSE search_interest END AS value FROM interest_files WHERE obs_date IS NOT NULL
UNION ALL
SELECT panel, 'social' AS source, file_name, line_no, obs_date AS date, 'social_score' AS metric, CASE WHEN NOT isfinite(social_score) AND NOT isinf(social_score) THEN NULL ELSE social_score END AS value FROM social_files WHERE obs_date IS NOT NULL
