-- uses: exchange_addresses
SELECT * REPLACE (lower(to_address) AS to_address)
FROM traces
ANTI JOIN exchange_addresses ON address = lower(to_address)
WHERE to_address IS NOT NULL
