WITH s AS (SELECT panel, keyword, obs_date AS date, interest AS search_interest, chunk_end FROM interest_chunks
       QUALIFY row_number() OVER (PARTITION BY panel, keyword, obs_date ORDER BY chunk_end DESC) = 1),
l AS (SELECT *, lag(chunk_end) OVER w AS prev_chunk_end, lag(search_interest) OVER w AS prev_value
      FROM s WINDOW w AS (PARTITION BY panel, keyword ORDER BY date))
SELECT panel, keyword, date, chunk_end, prev_chunk_end, prev_value, search_interest AS value
FROM l WHERE prev_chunk_end IS NOT NULL AND chunk_end <> prev_chunk_end
