WITH p AS (SELECT payload_id, panel, run_date, page, landed_at, body FROM feed_payloads
       WHERE source = 'markets' AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT payload_id, panel, run_date, page, landed_at, pos, json_extract(body, '$[' || (pos - 1) || ']') AS el
      FROM (SELECT *, unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS pos FROM p)),
ok AS (SELECT payload_id FROM p LEFT JOIN e USING (payload_id) GROUP BY payload_id
       HAVING bool_and(e.el IS NULL OR json_type(e.el) = 'OBJECT')),
els AS (SELECT e.* FROM e JOIN ok USING (payload_id))
SELECT payload_id, panel, run_date, page, CAST(pos AS INTEGER) AS pos,
       json_extract_string(el, '$.id') AS coin_id, json_extract_string(el, '$.symbol') AS symbol,
       CASE WHEN json_type(el, '$.market_cap') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.market_cap') AS DOUBLE) END AS market_cap, CASE WHEN json_type(el, '$.current_price') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.current_price') AS DOUBLE) END AS current_price,
       CASE WHEN json_type(el, '$.total_volume') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.total_volume') AS DOUBLE) END AS total_volume
FROM els
