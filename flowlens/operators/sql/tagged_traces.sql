-- Every trace with its UTC day, its amount, and the exchange at either end.
-- uses: exchange_addresses
SELECT t.* REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address),
       (block_time AT TIME ZONE 'UTC')::DATE AS day, coalesce(value_wei, 0)::HUGEINT AS wei,
       s.exchange AS from_exchange, s.known_since AS from_since, r.exchange AS to_exchange, r.known_since AS to_since
FROM traces t
LEFT JOIN exchange_addresses s ON s.address = lower(from_address)
LEFT JOIN exchange_addresses r ON r.address = lower(to_address)
