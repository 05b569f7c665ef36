WITH p AS (SELECT payload_id, panel, source, run_date, request, landed_at, body FROM feed_payloads
       WHERE source IN ('address_chart', 'tx_value_chart') AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.values') = 'ARRAY'),
e AS (SELECT payload_id, panel, source, run_date, request, landed_at, pos,
             json_extract(body, '$.values[' || (pos - 1) || ']') AS el
      FROM (SELECT *, unnest(range(1, CAST(json_array_length(body, '$.values') AS BIGINT) + 1)) AS pos FROM p))
SELECT payload_id, panel, source, CAST(pos AS INTEGER) AS pos, (DATE '1970-01-01' + CAST(floor((CASE WHEN json_type(el, '$.x') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.x') AS DOUBLE) END) / 86400) AS INTEGER)) AS date,
       CASE WHEN json_type(el, '$.y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.y') AS DOUBLE) END AS value
FROM e WHERE CASE WHEN json_type(el, '$.x') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.x') AS DOUBLE) END IS NOT NULL
