WITH p AS (SELECT payload_id, panel, run_date, page, landed_at, body FROM feed_payloads
       WHERE source = 'markets' AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT payload_id, panel, run_date, page, landed_at, pos, json_extract(body, '$[' || (pos - 1) || ']') AS el
      FROM (SELECT *, unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS pos FROM p)),
ok AS (SELECT payload_id FROM p LEFT JOIN e USING (payload_id) GROUP BY payload_id
       HAVING bool_and(e.el IS NULL OR json_type(e.el) = 'OBJECT')),
els AS (SELECT e.* FROM e JOIN ok USING (payload_id)),
first AS (SELECT p.payload_id FROM p JOIN ok USING (payload_id)
          QUALIFY row_number() OVER (PARTITION BY panel, run_date ORDER BY landed_at, payload_id) = 1),
c AS (SELECT els.panel, els.run_date, els.pos, CASE WHEN json_type(el, '$.market_cap') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.market_cap') AS DOUBLE) END AS cap, CASE WHEN json_type(el, '$.current_price') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.current_price') AS DOUBLE) END AS price
      FROM els JOIN first USING (payload_id) WHERE CASE WHEN json_type(el, '$.market_cap') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(el, '$.market_cap') AS DOUBLE) END IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY els.payload_id ORDER BY els.pos) <= 100),
t AS (SELECT panel, run_date, coalesce(sum(price * cap), 0) / nullif(sum(cap), 0) AS price_index,
             sum(cap) AS total_market_cap FROM c GROUP BY panel, run_date),
g AS (SELECT panel, run_date, CASE WHEN json_type(body, '$.data.total_volume.usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.data.total_volume.usd') AS DOUBLE) END AS volume_usd FROM feed_payloads
       WHERE source = 'global' AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND CASE WHEN json_type(body, '$.data.total_volume.usd') IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER','UINTEGER') THEN CAST(json_extract(body, '$.data.total_volume.usd') AS DOUBLE) END IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY panel, run_date ORDER BY landed_at, payload_id) = 1)
SELECT t.panel, t.run_date AS date, t.price_index, g.volume_usd AS dollar_volume, t.total_market_cap
FROM t JOIN g USING (panel, run_date)
