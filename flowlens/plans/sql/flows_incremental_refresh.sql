-- uses: all_flows
SELECT day, sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       sum(wei_in - wei_out) / 1e18 AS netflow_eth, count(*) AS flow_count,
       date_trunc('month', max(ingested_at) AT TIME ZONE 'UTC')::DATE AS last_batch
FROM all_flows
GROUP BY day
