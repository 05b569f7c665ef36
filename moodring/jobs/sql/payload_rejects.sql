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
      FROM e JOIN ok USING (payload_id)),
c AS (SELECT payload_id, panel, run_date, landed_at, body,
             CASE WHEN strpos(body, 'new Dygraph(') > 0 THEN substr(body, strpos(body, 'new Dygraph(') + 12) END AS after
      FROM feed_payloads WHERE source = 'chatter_page' AND body IS NOT NULL),
c2 AS (SELECT *, CASE WHEN strpos(after, '[[') > 0 THEN substr(after, strpos(after, '[[')) END AS rest FROM c),
c3 AS (SELECT *, CASE WHEN strpos(rest, ']]') > 0 THEN substr(rest, 1, strpos(rest, ']]') + 1) END AS chart FROM c2)
SELECT payload_id, panel, source, run_date, reason FROM (
  SELECT payload_id, panel, source, run_date, CASE
  WHEN raw IS NULL OR regexp_full_match(raw, '\s*') THEN 'empty'
  WHEN source <> 'chatter_page' AND body IS NULL THEN 'malformed'
  WHEN source = 'global' AND NOT (json_type(body) = 'OBJECT' AND CASE WHEN json_type(body, '$.data.total_volume.usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.data.total_volume.usd') AS DOUBLE) END IS NOT NULL) THEN 'invalid'
  WHEN source = 'address_chart' AND request LIKE '%timespan=3days%' AND payload_id NOT IN (SELECT payload_id FROM (SELECT payload_id, panel, run_date, landed_at, CASE WHEN json_type(body, '$.values[#-1].y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.values[#-1].y') AS DOUBLE) END AS value FROM feed_payloads
WHERE source = 'address_chart' AND request LIKE '%timespan=3days%' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.values') = 'ARRAY'
  AND json_array_length(body, '$.values') > 0 AND CASE WHEN json_type(body, '$.values[#-1].y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.values[#-1].y') AS DOUBLE) END IS NOT NULL)) THEN 'invalid'
  WHEN source = 'stats' AND payload_id NOT IN (SELECT payload_id FROM (SELECT payload_id, panel, run_date, landed_at,
       CASE WHEN json_exists(body, '$.estimated_transaction_volume_usd') THEN CASE WHEN json_type(body, '$.estimated_transaction_volume_usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.estimated_transaction_volume_usd') AS DOUBLE) END ELSE 0.0 END AS value
FROM feed_payloads
WHERE source = 'stats' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND (NOT json_exists(body, '$.estimated_transaction_volume_usd') OR CASE WHEN json_type(body, '$.estimated_transaction_volume_usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.estimated_transaction_volume_usd') AS DOUBLE) END IS NOT NULL))) THEN 'invalid'
  WHEN source = 'score_feed' AND payload_id NOT IN (SELECT payload_id FROM ok) THEN 'invalid'
  WHEN source = 'chatter_page' AND payload_id NOT IN (SELECT payload_id FROM c3 WHERE chart IS NOT NULL) THEN 'invalid'
END AS reason FROM (SELECT payload_id, panel, source, run_date, request, body AS raw,
                 CASE WHEN json_valid(body) THEN body END AS body FROM feed_payloads))
WHERE reason IS NOT NULL
