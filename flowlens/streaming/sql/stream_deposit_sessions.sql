-- uses: distinct_flows
WITH deposits AS (
    SELECT counterparty, block_time, wei,
           epoch_us(block_time)
               - lag(epoch_us(block_time)) OVER (PARTITION BY counterparty ORDER BY block_time) AS pause
    FROM distinct_flows
    WHERE direction = 'inflow'
)
SELECT counterparty, min(block_time) AS session_start, max(block_time) AS session_end, count(*) AS deposits,
       sum(wei) / 1e18 AS eth_inflow
FROM (SELECT *, count(*) FILTER (pause > 1_800_000_000) OVER (PARTITION BY counterparty ORDER BY block_time) AS burst
      FROM deposits)
GROUP BY counterparty, burst
