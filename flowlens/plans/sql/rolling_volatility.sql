-- uses: coerce_numeric
WITH filled AS (
    SELECT *, last_value(price_usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY day) AS price FROM coerce_numeric
), changes AS (
    SELECT * EXCLUDE (price),
           price / nullif(lag(price) OVER (PARTITION BY series_id ORDER BY day), 0) - 1 AS daily_return
    FROM filled
)
SELECT *, CASE WHEN count(daily_return) OVER recent = 7 THEN stddev_samp(daily_return) OVER recent END AS rolling_vol_7d
FROM changes
WINDOW recent AS (PARTITION BY series_id ORDER BY day ROWS 6 PRECEDING)
