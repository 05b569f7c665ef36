SELECT payload_id, panel, run_date, CASE WHEN json_type(body, '$.data.total_volume.usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.data.total_volume.usd') AS DOUBLE) END AS volume_usd
FROM feed_payloads WHERE source = 'global' AND json_valid(body) AND json_type(body) = 'OBJECT'
