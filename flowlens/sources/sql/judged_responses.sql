-- Each block response with its decoded fields and the reason, if any, why it is unusable.
WITH documents AS (
    -- DuckDB would take a bare NaN or Infinity for JSON.
    SELECT * EXCLUDE (body),
           CASE WHEN NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')
                THEN try_cast(body AS JSON) END AS doc
    FROM block_responses
), numbers AS (
    SELECT *, list_transform(
        [doc ->> '$.result.gasUsed', doc ->> '$.result.gasLimit',
         CASE WHEN json_exists(doc, '$.result.baseFeePerGas') THEN doc ->> '$.result.baseFeePerGas' ELSE '0x0' END],
        lambda text: CASE WHEN regexp_full_match(text, '0x[0-9a-fA-F]+') THEN try_cast(text AS BIGINT) END) AS parsed
    FROM documents
)
SELECT response_id, block_number, fetched_at, parsed[1] AS gas_used, parsed[2] AS gas_limit, parsed[3] AS base_fee_wei,
       coalesce(json_array_length(doc, '$.result.transactions'), 0)::BIGINT AS tx_count,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(doc, '$.error') THEN 'service_error'
            WHEN json_type(doc, '$.result') IS DISTINCT FROM 'OBJECT' THEN 'no_result'
            WHEN (doc ->> '$.result.gasUsed') IS NULL OR (doc ->> '$.result.gasLimit') IS NULL THEN 'missing_field'
            WHEN list_count(parsed) < 3 THEN 'bad_hex' END AS reason
FROM numbers
