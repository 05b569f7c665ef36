SELECT panel, regexp_replace(regexp_replace(file_name, '^market_', ''), '\.csv$', '') AS batch, line_no,
       obs_date AS date,
       CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index,
       CASE WHEN NOT isfinite(dollar_volume) AND NOT isinf(dollar_volume) THEN NULL ELSE dollar_volume END AS dollar_volume,
       CASE WHEN NOT isfinite(total_market_cap) AND NOT isinf(total_market_cap) THEN NULL ELSE total_market_cap END AS total_market_cap
FROM market_files WHERE obs_date IS NOT NULL
