-- uses: page_arrays
SELECT page_id, symbol, fetched_at, candle_pos, (entry ->> 0)::BIGINT // 1000 AS open_seconds,
       DATE '1970-01-01' + ((entry ->> 0)::BIGINT // 86400000)::INTEGER AS day,
       CASE WHEN isfinite(try_cast(entry ->> 4 AS DOUBLE)) THEN try_cast(entry ->> 4 AS DOUBLE) END AS price_usd
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS candle_pos
      FROM page_arrays)
WHERE regexp_full_match(entry ->> 0, '[0-9]{1,14}')
