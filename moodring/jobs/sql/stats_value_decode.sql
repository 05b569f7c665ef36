SELECT payload_id, panel, run_date, value FROM (SELECT payload_id, panel, run_date, landed_at,
       CASE WHEN json_exists(body, '$.estimated_transaction_volume_usd') THEN CASE WHEN json_type(body, '$.estimated_transaction_volume_usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.estimated_transaction_volume_usd') AS DOUBLE) END ELSE 0.0 END AS value
FROM feed_payloads
WHERE source = 'stats' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND (NOT json_exists(body, '$.estimated_transaction_volume_usd') OR CASE WHEN json_type(body, '$.estimated_transaction_volume_usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.estimated_transaction_volume_usd') AS DOUBLE) END IS NOT NULL))
