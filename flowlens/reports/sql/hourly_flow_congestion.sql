-- uses: all_flows, blocks_decode
SELECT date_trunc('hour', block_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       coalesce(sum(wei_in), 0) / 1e18 AS eth_inflow, coalesce(sum(wei_out), 0) / 1e18 AS eth_outflow,
       coalesce(sum(wei_in - wei_out), 0) / 1e18 AS netflow_eth, count(response_id) AS blocks,
       coalesce(sum(tx_count), 0)::BIGINT AS tx_count, avg(base_fee_gwei) AS mean_base_fee_gwei,
       avg(gas_used_ratio) AS mean_gas_used_ratio
FROM (SELECT * FROM all_flows UNION ALL BY NAME SELECT * FROM blocks_decode)
GROUP BY ALL
