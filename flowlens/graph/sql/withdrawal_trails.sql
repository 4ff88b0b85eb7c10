-- uses: paid_transfers
WITH RECURSIVE trails AS (
    SELECT from_exchange AS exchange, to_address AS address, block_time AS arrival, true AS direct
    FROM paid_transfers
    WHERE from_exchange IS NOT NULL AND to_private
    UNION
    SELECT exchange, to_address, block_time, false
    FROM trails
    JOIN paid_transfers ON from_address = address AND block_time >= arrival AND to_private
)
SELECT exchange, address, min(arrival) AS first_arrival, bool_or(direct) AS direct FROM trails GROUP BY ALL
