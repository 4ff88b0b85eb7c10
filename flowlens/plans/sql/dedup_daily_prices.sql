-- uses: typed_candles
SELECT symbol, day, fetched_at, page_id, candle_pos, price_usd
FROM typed_candles
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at, page_id, candle_pos) = 1
