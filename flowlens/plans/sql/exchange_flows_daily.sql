-- uses: recent_flows
SELECT day, sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       sum(wei_in - wei_out) / 1e18 AS netflow_eth
FROM recent_flows
GROUP BY day
