WITH m AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index, CASE WHEN NOT isfinite(dollar_volume) AND NOT isinf(dollar_volume) THEN NULL ELSE dollar_volume END AS dollar_volume
FROM market_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
k AS (SELECT * FROM m WHERE price_index IS NOT NULL AND dollar_volume IS NOT NULL),
st AS (SELECT panel, avg(price_index) AS mp, stddev_pop(price_index) AS sp, min(price_index) = max(price_index) AS cp,
              avg(dollar_volume) AS mv, stddev_pop(dollar_volume) AS sv, min(dollar_volume) = max(dollar_volume) AS cv
       FROM k GROUP BY panel)
SELECT panel, date,
       CASE WHEN cp THEN 0.0 ELSE (price_index - mp) / sp END AS price_index_z,
       CASE WHEN cv THEN 0.0 ELSE (dollar_volume - mv) / sv END AS dollar_volume_z
FROM k JOIN st USING (panel)
