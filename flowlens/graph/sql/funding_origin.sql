-- uses: paid_transfers
WITH RECURSIVE firsts AS (
    SELECT address, exchange, if(exchange IS NULL, payer, NULL) AS funder
    FROM (SELECT to_address AS address, to_exchange AS exchange, from_address AS payer, block_time, trace_id
          FROM paid_transfers
          UNION ALL SELECT from_address, from_exchange, NULL, block_time, trace_id FROM paid_transfers)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_time, trace_id) = 1
), tree AS (
    SELECT address, funder, address AS origin, 0::BIGINT AS depth, exchange AS origin_exchange
    FROM firsts
    WHERE funder IS NULL
    UNION ALL
    SELECT f.address, f.funder, origin, depth + 1, origin_exchange FROM firsts f JOIN tree t ON f.funder = t.address
)
SELECT * FROM tree
