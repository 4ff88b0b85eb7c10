-- uses: page_arrays, candles_decode
SELECT page_id, p.symbol,
       CASE WHEN bool_or(entries IS NULL) THEN 'invalid' WHEN count(day) = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(day) AS candles, min(day) AS oldest_day, max(day) AS newest_day,
       min(open_seconds) * 1000 - 1 AS next_end_ms, count(*) FILTER (is_first) AS new_days
FROM page_arrays p
LEFT JOIN candles_decode USING (page_id)
GROUP BY page_id, p.symbol
