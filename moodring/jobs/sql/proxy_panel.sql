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
QUALIFY row_number() OVER (PARTITION BY panel, obs_date ORDER BY file_name, line_no) = 1),
a AS (
  SELECT m.panel, m.date, m.price_index, m.dollar_volume, o.active_addresses, o.chain_usd, i.search_interest, s.social_score
  FROM m LEFT JOIN o USING (panel, date) LEFT JOIN i USING (panel, date) LEFT JOIN s USING (panel, date)),
v AS (SELECT *, CASE WHEN count(price_index) OVER w = 30 THEN stddev_samp(price_index) OVER w END AS volatility
      FROM a WINDOW w AS (PARTITION BY panel ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
sc AS (SELECT panel, date,
       CASE WHEN max(price_index) OVER (PARTITION BY panel) IS NULL OR max(price_index) OVER (PARTITION BY panel) = 0 THEN price_index ELSE price_index / max(price_index) OVER (PARTITION BY panel) * 100 END AS price_index,
       CASE WHEN max(volatility) OVER (PARTITION BY panel) IS NULL OR max(volatility) OVER (PARTITION BY panel) = 0 THEN volatility ELSE volatility / max(volatility) OVER (PARTITION BY panel) * 100 END AS volatility,
       CASE WHEN max(search_interest) OVER (PARTITION BY panel) IS NULL OR max(search_interest) OVER (PARTITION BY panel) = 0 THEN search_interest ELSE search_interest / max(search_interest) OVER (PARTITION BY panel) * 100 END AS search_interest,
       CASE WHEN max(social_score) OVER (PARTITION BY panel) IS NULL OR max(social_score) OVER (PARTITION BY panel) = 0 THEN social_score ELSE social_score / max(social_score) OVER (PARTITION BY panel) * 100 END AS social_score,
       CASE WHEN max(dollar_volume) OVER (PARTITION BY panel) IS NULL OR max(dollar_volume) OVER (PARTITION BY panel) = 0 THEN dollar_volume ELSE dollar_volume / max(dollar_volume) OVER (PARTITION BY panel) * 100 END AS dollar_volume,
       CASE WHEN max(active_addresses) OVER (PARTITION BY panel) IS NULL OR max(active_addresses) OVER (PARTITION BY panel) = 0 THEN active_addresses ELSE active_addresses / max(active_addresses) OVER (PARTITION BY panel) * 100 END AS active_addresses,
       CASE WHEN max(chain_usd) OVER (PARTITION BY panel) IS NULL OR max(chain_usd) OVER (PARTITION BY panel) = 0 THEN chain_usd ELSE chain_usd / max(chain_usd) OVER (PARTITION BY panel) * 100 END AS chain_usd
       FROM v WHERE volatility IS NOT NULL),
ff AS (SELECT panel, date, price_index, volatility,
              last_value(search_interest IGNORE NULLS) OVER (PARTITION BY panel ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS search_interest,
              social_score, dollar_volume, active_addresses, chain_usd FROM sc)
SELECT panel, date, coalesce(price_index, 0.0) AS price_index, coalesce(volatility, 0.0) AS volatility, coalesce(search_interest, 0.0) AS search_interest, coalesce(social_score, 0.0) AS social_score, coalesce(dollar_volume, 0.0) AS dollar_volume, coalesce(active_addresses, 0.0) AS active_addresses, coalesce(chain_usd, 0.0) AS chain_usd FROM ff
