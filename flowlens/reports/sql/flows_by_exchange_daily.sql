-- uses: all_flows
SELECT exchange, day, sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       sum(wei_in - wei_out) / 1e18 AS netflow_eth, count(*) FILTER (direction = 'inflow') AS inflow_count,
       count(*) FILTER (direction = 'outflow') AS outflow_count,
       sum(wei) / nullif(sum(sum(wei)) OVER (PARTITION BY day), 0) AS volume_share
FROM all_flows
GROUP BY exchange, day
