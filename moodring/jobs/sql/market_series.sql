SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index, CASE WHEN NOT isfinite(dollar_volume) AND NOT isinf(dollar_volume) THEN NULL ELSE dollar_volume END AS dollar_volume
FROM market_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1
