SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(search_interest) AND NOT isinf(search_interest) THEN NULL ELSE search_interest END AS search_interest
FROM interest_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1
