WITH m AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index
FROM market_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1)
SELECT panel, date, price_index, price_index - lag(price_index) OVER (PARTITION BY panel ORDER BY date) AS change
FROM m
