-- One row per series, day and metric.
-- uses: series_features
SELECT series_id, day, netflow_eth,
       unnest(['eth_inflow', 'eth_outflow', 'netflow_eth', 'price_usd', 'daily_return', 'next_day_return',
               'block_tx_count', 'block_base_fee_gwei', 'block_gas_used_ratio']) AS metric,
       unnest([eth_inflow, eth_outflow, netflow_eth, price_usd, daily_return, next_day_return,
               block_tx_count, block_base_fee_gwei, block_gas_used_ratio]) AS x
FROM series_features
