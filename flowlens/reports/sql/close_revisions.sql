-- uses: typed_candles
SELECT symbol, day, len(closes) AS candles, list_min(closes) AS lowest_close, list_max(closes) AS highest_close,
       closes[1] AS first_close, closes[-1] AS last_close, closes[-1] / nullif(closes[1], 0) - 1 AS revision
FROM (SELECT symbol, day, list(price_usd ORDER BY fetched_at, page_id, candle_pos) AS closes
      FROM typed_candles
      WHERE price_usd IS NOT NULL
      GROUP BY symbol, day
      HAVING count(DISTINCT price_usd) > 1)
