-- uses: tagged_traces
WITH once AS (
    SELECT DISTINCT ON (trace_id) * FROM tagged_traces WHERE success
)
SELECT address, exchange, sum(got)::DECIMAL(38, 0) AS received_wei, sum(paid)::DECIMAL(38, 0) AS sent_wei,
       sum(got - paid)::DECIMAL(38, 0) AS net_wei, max(block_time) AS last_active
FROM (SELECT to_address AS address, to_exchange AS exchange, wei AS got, 0 AS paid, block_time FROM once
      UNION ALL SELECT from_address, from_exchange, 0, wei, block_time FROM once)
WHERE exchange IS NOT NULL
GROUP BY ALL
