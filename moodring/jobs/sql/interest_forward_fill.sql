WITH m AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index
FROM market_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
i AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(search_interest) AND NOT isinf(search_interest) THEN NULL ELSE search_interest END AS search_interest
FROM interest_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1)
SELECT m.panel, m.date,
       last_value(i.search_interest IGNORE NULLS) OVER (PARTITION BY m.panel ORDER BY m.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS search_interest
FROM m LEFT JOIN i USING (panel, date)
