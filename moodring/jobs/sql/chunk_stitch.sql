WITH s AS (SELECT panel, keyword, obs_date AS date, interest AS search_interest, chunk_end FROM interest_chunks
       QUALIFY row_number() OVER (PARTITION BY panel, keyword, obs_date ORDER BY chunk_end DESC) = 1)
SELECT panel, keyword, date, search_interest, chunk_end FROM s
