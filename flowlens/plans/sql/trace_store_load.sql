WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id) > 1 AS repeated,
           success IS NULL OR value_wei IS NULL OR value_wei < 0
               OR regexp_full_match(lower(from_address), '0x[0-9a-f]{40}') IS FALSE
               OR regexp_full_match(lower(to_address), '0x[0-9a-f]{40}') IS FALSE AS broken
    FROM traces
)
SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS input_rows,
       count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (NOT repeated AND broken) AS quarantined_rows,
       count(*) FILTER (NOT repeated AND NOT broken) AS stored_rows,
       coalesce(sum(value_wei) FILTER (NOT repeated AND NOT broken AND success), 0) AS moved_wei
FROM judged
GROUP BY ALL
