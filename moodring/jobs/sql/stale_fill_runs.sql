WITH m AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index
FROM market_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
i AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(search_interest) AND NOT isinf(search_interest) THEN NULL ELSE search_interest END AS search_interest
FROM interest_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
a AS (SELECT m.panel, m.date, i.search_interest AS v,
             count(i.search_interest) OVER (PARTITION BY m.panel ORDER BY m.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
      FROM m LEFT JOIN i USING (panel, date)),
last AS (SELECT panel, max(date) FILTER (WHERE v IS NOT NULL) AS last_interest_date FROM a GROUP BY panel),
gaps AS (SELECT panel, max(n) AS longest_gap FROM (SELECT panel, island, count(*) AS n FROM a WHERE v IS NULL GROUP BY panel, island) GROUP BY panel)
SELECT panel, last.last_interest_date,
       count(*) FILTER (WHERE last.last_interest_date IS NULL OR a.date > last.last_interest_date) AS stale_dates,
       coalesce(any_value(gaps.longest_gap), 0) AS longest_gap
FROM a JOIN last USING (panel) LEFT JOIN gaps USING (panel)
GROUP BY panel, last.last_interest_date
