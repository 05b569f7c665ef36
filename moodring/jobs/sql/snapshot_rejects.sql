SELECT 'market' AS source, panel, file_name, line_no, CASE WHEN obs_date IS NULL THEN 'no_date' ELSE 'not_a_number' END AS reason FROM market_files WHERE obs_date IS NULL OR coalesce(NOT isfinite(price_index) AND NOT isinf(price_index), false) OR coalesce(NOT isfinite(dollar_volume) AND NOT isinf(dollar_volume), false) OR coalesce(NOT isfinite(total_market_cap) AND NOT isinf(total_market_cap), false)
UNION ALL
SELECT 'onchain' AS source, panel, file_name, line_no, CASE WHEN obs_date IS NULL THEN 'no_date' ELSE 'not_a_number' END AS reason FROM onchain_files WHERE obs_date IS NULL OR coalesce(NOT isfinite(active_addresses) AND NOT isinf(active_addresses), false) OR coalesce(NOT isfinite(chain_usd) AND NOT isinf(chain_usd), false)
UNION ALL
SELECT 'interest' AS source, panel, file_name, line_no, CASE WHEN obs_date IS NULL THEN 'no_date' ELSE 'not_a_number' END AS reason FROM interest_files WHERE obs_date IS NULL OR coalesce(NOT isfinite(search_interest) AND NOT isinf(search_interest), false)
UNION ALL
SELECT 'social' AS source, panel, file_name, line_no, CASE WHEN obs_date IS NULL THEN 'no_date' ELSE 'not_a_number' END AS reason FROM social_files WHERE obs_date IS NULL OR coalesce(NOT isfinite(social_score) AND NOT isinf(social_score), false)
