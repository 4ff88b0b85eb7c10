-- uses: typed_candles
SELECT symbol, day, price_usd, lag(day) OVER history AS previous_day, lag(price_usd) OVER history AS previous_price_usd,
       price_usd / nullif(lag(price_usd) OVER history, 0) - 1 AS price_change
FROM (SELECT * FROM typed_candles
      WHERE price_usd IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC, page_id DESC, candle_pos DESC) = 1)
WINDOW history AS (PARTITION BY symbol ORDER BY day)
QUALIFY lead(day) OVER history IS NULL
