SELECT panel, keyword, obs_date AS date, interest AS search_interest FROM interest_chunks
QUALIFY chunk_end = max(chunk_end) OVER (PARTITION BY panel, keyword)
  AND obs_date BETWEEN DATE '2025-12-31' - 30 AND DATE '2025-12-31'
