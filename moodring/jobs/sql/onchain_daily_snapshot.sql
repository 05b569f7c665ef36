WITH a AS (SELECT panel, run_date, value FROM (SELECT payload_id, panel, run_date, landed_at, CASE WHEN json_type(body, '$.values[#-1].y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.values[#-1].y') AS DOUBLE) END AS value FROM feed_payloads
WHERE source = 'address_chart' AND request LIKE '%timespan=3days%' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.values') = 'ARRAY'
  AND json_array_length(body, '$.values') > 0 AND CASE WHEN json_type(body, '$.values[#-1].y') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.values[#-1].y') AS DOUBLE) END IS NOT NULL)
           QUALIFY row_number() OVER (PARTITION BY panel, run_date ORDER BY landed_at, payload_id) = 1),
s AS (SELECT panel, run_date, value FROM (SELECT payload_id, panel, run_date, landed_at,
       CASE WHEN json_exists(body, '$.estimated_transaction_volume_usd') THEN CASE WHEN json_type(body, '$.estimated_transaction_volume_usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.estimated_transaction_volume_usd') AS DOUBLE) END ELSE 0.0 END AS value
FROM feed_payloads
WHERE source = 'stats' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND (NOT json_exists(body, '$.estimated_transaction_volume_usd') OR CASE WHEN json_type(body, '$.estimated_transaction_volume_usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.estimated_transaction_volume_usd') AS DOUBLE) END IS NOT NULL))
      QUALIFY row_number() OVER (PARTITION BY panel, run_date ORDER BY landed_at, payload_id) = 1)
SELECT a.panel, a.run_date AS date, a.value AS active_addresses, s.value AS chain_usd FROM a JOIN s USING (panel, run_date)
