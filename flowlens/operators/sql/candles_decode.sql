-- uses: typed_candles
SELECT page_id, candle_pos, symbol, open_seconds, day, price_usd,
       row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at, page_id, candle_pos) = 1 AS is_first
FROM typed_candles
