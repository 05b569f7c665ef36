WITH p AS (SELECT payload_id, panel, source, run_date, request, landed_at, body FROM feed_payloads
       WHERE source IN ('address_chart', 'tx_value_chart') AND request LIKE '%timespan=2years%' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.values') = 'ARRAY'),
e AS (SELECT payload_id, panel, source, run_date, request, landed_at, pos,
             json_extract(body, '$.values[' || (pos - 1) || ']') AS el
      FROM (SELECT *, unnest(range(1, CAST(json_array_length(body, '$.values') AS BIGINT) + 1)) AS pos FROM p)),
first AS (SELECT payload_id FROM p QUALIFY row_number() OVER (PARTITION BY panel, source ORDER BY run_date DESC, landed_at, payload_id) = 1),
pts AS (SELECT panel, source, pos, (DATE '1970-01-01' + CAST(floor((CASE WHEN json_type(el, '$.x') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.x') AS DOUBLE) END) / 86400) AS INTEGER)) AS date, CASE WHEN json_type(el, '$.y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.y') AS DOUBLE) END AS value
        FROM e JOIN first USING (payload_id) WHERE CASE WHEN json_type(el, '$.x') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.x') AS DOUBLE) END IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY panel, source, (DATE '1970-01-01' + CAST(floor((CASE WHEN json_type(el, '$.x') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.x') AS DOUBLE) END) / 86400) AS INTEGER)) ORDER BY pos) = 1)
SELECT a.panel, a.date, a.value AS active_addresses, t.value AS chain_usd
FROM (SELECT * FROM pts WHERE source = 'address_chart') a JOIN (SELECT * FROM pts WHERE source = 'tx_value_chart') t
  USING (panel, date)
