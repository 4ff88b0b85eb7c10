-- uses: distinct_flows
SELECT exchange, date_trunc('hour', block_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       sum(wei_in - wei_out) / 1e18 AS netflow_eth,
       count(*) AS flow_count
FROM distinct_flows
GROUP BY ALL
