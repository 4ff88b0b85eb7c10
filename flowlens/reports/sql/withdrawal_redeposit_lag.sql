-- uses: distinct_flows
WITH withdrawals AS (
    SELECT counterparty, block_time, arg_max(exchange, trace_id) AS exchange
    FROM distinct_flows
    WHERE direction = 'outflow'
    GROUP BY ALL
), matches AS (
    SELECT w.exchange AS from_exchange, d.exchange AS to_exchange, wei,
           (epoch_us(d.block_time) - epoch_us(w.block_time)) / 1e6 AS waited
    FROM (SELECT * FROM distinct_flows WHERE direction = 'inflow') d
    ASOF JOIN withdrawals w ON w.counterparty = d.counterparty AND d.block_time > w.block_time
)
SELECT from_exchange, to_exchange, count(*) AS deposits, sum(wei) / 1e18 AS eth_inflow,
       median(waited) AS median_lag_seconds, count(*) FILTER (waited <= 86400) AS within_day
FROM matches
GROUP BY ALL
