-- uses: paid_transfers
WITH once AS (
    SELECT DISTINCT ON (trace_id) * FROM paid_transfers
), sent AS (
    SELECT from_address AS address, min(to_exchange) AS exchange, count(*) AS sweeps, sum(wei) AS paid
    FROM once
    WHERE from_exchange IS NULL
    GROUP BY from_address
    HAVING count(to_exchange) = count(*) AND count(DISTINCT to_exchange) = 1
), received AS (
    SELECT to_address AS address, count(DISTINCT from_address) AS senders, sum(wei) AS got FROM once GROUP BY ALL
)
SELECT address, exchange, sweeps, senders, got / 1e18 AS received_eth, paid / 1e18 AS sent_eth
FROM sent
JOIN received USING (address)
WHERE paid * 10 BETWEEN got * 9 AND got * 10
