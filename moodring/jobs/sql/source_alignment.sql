WITH m AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(price_index) AND NOT isinf(price_index) THEN NULL ELSE price_index END AS price_index, CASE WHEN NOT isfinite(dollar_volume) AND NOT isinf(dollar_volume) THEN NULL ELSE dollar_volume END AS dollar_volume
FROM market_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
o AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(active_addresses) AND NOT isinf(active_addresses) THEN NULL ELSE active_addresses END AS active_addresses, CASE WHEN NOT isfinite(chain_usd) AND NOT isinf(chain_usd) THEN NULL ELSE chain_usd END AS chain_usd
FROM onchain_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
i AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(search_interest) AND NOT isinf(search_interest) THEN NULL ELSE search_interest END AS search_interest
FROM interest_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
s AS (SELECT panel, obs_date AS date, CASE WHEN NOT isfinite(social_score) AND NOT isinf(social_score) THEN NULL ELSE social_score END AS social_score
FROM social_files WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1)
SELECT m.panel, m.date, m.price_index, m.dollar_volume, o.active_addresses, o.chain_usd,
       i.search_interest, s.social_score
FROM m LEFT JOIN o USING (panel, date) LEFT JOIN i USING (panel, date) LEFT JOIN s USING (panel, date)
