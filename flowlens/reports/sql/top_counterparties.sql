-- uses: all_flows
SELECT exchange, row_number() OVER (PARTITION BY exchange ORDER BY sum(wei) DESC, counterparty) AS place, counterparty,
       sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       sum(wei_in - wei_out) / 1e18 AS netflow_eth,
       count(*) AS flow_count, count(DISTINCT day) AS active_days, min(block_time) AS first_seen,
       max(block_time) AS last_seen
FROM all_flows
GROUP BY exchange, counterparty
QUALIFY place <= 20
