-- uses: candles_decode
WITH filled AS (
    SELECT symbol, day, price_usd, last_value(price_usd IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day) AS price
    FROM candles_decode
    WHERE is_first
), changes AS (
    SELECT * EXCLUDE (price), price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY day), 0) - 1 AS daily_return
    FROM filled
)
SELECT *, CASE WHEN count(daily_return) OVER recent = 7 THEN stddev_samp(daily_return) OVER recent END AS rolling_vol_7d
FROM changes
WINDOW recent AS (PARTITION BY symbol ORDER BY day ROWS 6 PRECEDING)
