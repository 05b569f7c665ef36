WITH d AS (SELECT * FROM coin_listings
QUALIFY row_number() OVER (PARTITION BY panel, run_date, page, pos ORDER BY fetched_at DESC) = 1),
t AS (SELECT *, row_number() OVER (PARTITION BY panel, run_date ORDER BY page, pos) AS rank
      FROM d WHERE market_cap IS NOT NULL QUALIFY rank <= 100)
SELECT panel, run_date, CAST(rank AS INTEGER) AS rank, coin_id, market_cap, current_price, total_volume FROM t
