-- uses: netflow, block_metrics, rolling_volatility
SELECT series_id, day, eth_inflow, eth_outflow, netflow_eth, sample_block_number, block_tx_count, block_gas_used_ratio,
       block_base_fee_gwei, price_usd, daily_return, rolling_vol_7d
FROM netflow
LEFT JOIN block_metrics USING (series_id, day)
LEFT JOIN rolling_volatility USING (series_id, day)
