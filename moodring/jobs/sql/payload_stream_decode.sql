WITH p AS (SELECT payload_id, panel, run_date, request, landed_at, body FROM feed_payloads
       WHERE source = 'score_feed' AND true AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT payload_id, panel, run_date, request, landed_at, pos, json_extract(body, '$.data[' || (pos - 1) || ']') AS el
      FROM (SELECT *, unnest(range(1, CAST(json_array_length(body, '$.data') AS BIGINT) + 1)) AS pos FROM p)),
ok AS (SELECT p.payload_id FROM p LEFT JOIN e USING (payload_id) GROUP BY p.payload_id
       HAVING bool_and(e.el IS NULL OR (json_type(e.el) = 'OBJECT'
              AND coalesce(regexp_full_match(json_extract_string(e.el, '$.timestamp'), '\s*[+-]?\d+\s*'), false)
              AND coalesce(regexp_full_match(json_extract_string(e.el, '$.value'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), false)))),
v AS (SELECT e.payload_id, e.panel, e.run_date, e.request, e.landed_at, e.pos,
             (DATE '1970-01-01' + CAST(floor((CAST(trim(json_extract_string(e.el, '$.timestamp')) AS BIGINT)) / 86400) AS INTEGER)) AS date,
             CAST(trim(json_extract_string(e.el, '$.value')) AS DOUBLE) AS social_score
      FROM e JOIN ok USING (payload_id))
SELECT panel, date, social_score FROM v
QUALIFY row_number() OVER (PARTITION BY panel, date
        ORDER BY (request NOT LIKE '%limit=7%'), run_date, landed_at, payload_id, pos) = 1
