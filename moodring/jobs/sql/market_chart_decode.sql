WITH p AS (SELECT payload_id, panel, run_date, landed_at, body FROM feed_payloads
       WHERE source = 'market_chart' AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.prices') = 'ARRAY' AND json_type(body, '$.total_volumes') = 'ARRAY'),
pr AS (SELECT payload_id, panel, run_date, landed_at, pos,
              CASE WHEN json_type(body, '$.prices[' || i || '][0]') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.prices[' || i || '][0]') AS DOUBLE) END AS ms, CASE WHEN json_type(body, '$.prices[' || i || '][1]') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.prices[' || i || '][1]') AS DOUBLE) END AS price_index
       FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.prices') AS BIGINT))) AS i, i + 1 AS pos FROM p)),
vo AS (SELECT payload_id, vpos, CASE WHEN json_type(body, '$.total_volumes[' || i || '][0]') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.total_volumes[' || i || '][0]') AS DOUBLE) END AS ms, CASE WHEN json_type(body, '$.total_volumes[' || i || '][1]') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.total_volumes[' || i || '][1]') AS DOUBLE) END AS dollar_volume
       FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.total_volumes') AS BIGINT))) AS i, i + 1 AS vpos FROM p)),
v1 AS (SELECT * FROM vo WHERE ms IS NOT NULL QUALIFY row_number() OVER (PARTITION BY payload_id, ms ORDER BY vpos) = 1),
pairs AS (SELECT pr.payload_id, pr.panel, pr.run_date, pr.landed_at, pr.pos, pr.ms, pr.price_index, v1.dollar_volume
          FROM pr JOIN v1 ON pr.payload_id = v1.payload_id AND pr.ms = v1.ms)
SELECT payload_id, panel, CAST(pos AS INTEGER) AS pos, make_timestamp(CAST(ms AS BIGINT) * 1000) AS ts,
       (DATE '1970-01-01' + CAST(floor((ms) / 86400000) AS INTEGER)) AS date, price_index, dollar_volume
FROM pairs
