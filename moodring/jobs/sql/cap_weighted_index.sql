WITH d AS (SELECT * FROM coin_listings
QUALIFY row_number() OVER (PARTITION BY panel, run_date, page, pos ORDER BY fetched_at DESC) = 1),
t AS (SELECT *, row_number() OVER (PARTITION BY panel, run_date ORDER BY page, pos) AS rank
      FROM d WHERE market_cap IS NOT NULL QUALIFY rank <= 100),
tot AS (SELECT panel, run_date,
               coalesce(sum(current_price * market_cap), 0) / nullif(sum(market_cap), 0) AS price_index,
               sum(market_cap) AS total_market_cap, coalesce(sum(total_volume), 0) AS total_volume,
               count(*) AS n_coins
        FROM t GROUP BY panel, run_date)
SELECT panel, run_date, price_index FROM tot
