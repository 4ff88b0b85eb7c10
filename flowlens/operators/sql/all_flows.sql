-- Deposits and withdrawals, as often as the feed delivered them.
-- uses: tagged_traces
SELECT *, 'inflow' AS direction, to_exchange AS exchange, to_address AS wallet, from_address AS counterparty,
       wei AS wei_in, 0::HUGEINT AS wei_out
FROM tagged_traces
WHERE success AND to_exchange IS NOT NULL AND from_exchange IS NULL AND from_address IS NOT NULL
UNION ALL
SELECT *, 'outflow', from_exchange, from_address, to_address, 0, wei
FROM tagged_traces
WHERE success AND from_exchange IS NOT NULL AND to_exchange IS NULL AND to_address IS NOT NULL
