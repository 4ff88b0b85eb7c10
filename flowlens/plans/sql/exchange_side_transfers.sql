-- uses: exchange_addresses
SELECT * REPLACE (lower(from_address) AS from_address)
FROM traces
SEMI JOIN exchange_addresses ON address = lower(from_address)
