SELECT panel, run_date, page, pos, coin_id, symbol, market_cap, current_price, total_volume, fetched_at
FROM (SELECT * FROM coin_listings
QUALIFY row_number() OVER (PARTITION BY panel, run_date, page, pos ORDER BY fetched_at DESC) = 1)
