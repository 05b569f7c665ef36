SELECT panel, chunk_start, chunk_end, obs_date AS date, interest AS search_interest
FROM interest_chunks WHERE keyword = 'crypto'
