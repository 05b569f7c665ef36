SELECT payload_id, panel, run_date, value FROM (SELECT payload_id, panel, run_date, landed_at, CASE WHEN json_type(body, '$.values[#-1].y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.values[#-1].y') AS DOUBLE) END AS value FROM feed_payloads
WHERE source = 'address_chart' AND request LIKE '%timespan=3days%' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.values') = 'ARRAY'
  AND json_array_length(body, '$.values') > 0 AND CASE WHEN json_type(body, '$.values[#-1].y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.values[#-1].y') AS DOUBLE) END IS NOT NULL)
