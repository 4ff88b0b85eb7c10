SELECT source, payload_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, strlen(body) AS body_bytes,
       sha256(body) AS body_sha256
FROM (SELECT 'results' AS source, envelope_id AS payload_id, fetched_at, body FROM result_envelopes
      UNION ALL SELECT 'candles', page_id, fetched_at, body FROM candle_pages
      UNION ALL SELECT 'blocks', response_id, fetched_at, body FROM block_responses)
