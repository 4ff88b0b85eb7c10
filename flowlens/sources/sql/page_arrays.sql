-- Each candle page with its entries, which are null unless the body is an array of arrays.
SELECT page_id, symbol, fetched_at,
       if(len(list_filter(entries, lambda e: json_type(e) IS DISTINCT FROM 'ARRAY')) = 0, entries, NULL) AS entries
FROM (
    -- DuckDB would take a bare NaN or Infinity for JSON.
    SELECT *, CASE WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf') THEN NULL
                   WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS entries
    FROM candle_pages
)
