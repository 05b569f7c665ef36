WITH d AS (SELECT * FROM coin_listings
QUALIFY row_number() OVER (PARTITION BY panel, run_date, page, pos ORDER BY fetched_at DESC) = 1),
t AS (SELECT *, row_number() OVER (PARTITION BY panel, run_date ORDER BY page, pos) AS rank
      FROM d WHERE market_cap IS NOT NULL QUALIFY rank <= 100),
tot AS (SELECT panel, run_date,
               coalesce(sum(current_price * market_cap), 0) / nullif(sum(market_cap), 0) AS price_index,
               sum(market_cap) AS total_market_cap, coalesce(sum(total_volume), 0) AS total_volume,
               count(*) AS n_coins
        FROM t GROUP BY panel, run_date),
g AS (SELECT panel, run_date,
              TRY_CAST(json_extract(body, '$.data.total_volume.usd') AS DOUBLE) AS volume_usd,
              json_type(body, '$.data.total_volume.usd') AS t
       FROM feed_payloads
       WHERE source = 'global' AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.data.total_volume.usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
       QUALIFY row_number() OVER (PARTITION BY panel, run_date ORDER BY landed_at, payload_id) = 1)
SELECT tot.panel, tot.run_date AS date, tot.price_index, g.volume_usd AS dollar_volume, tot.total_market_cap
FROM tot JOIN g USING (panel, run_date)
