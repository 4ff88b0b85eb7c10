-- uses: series_features
SELECT series_id, day, block_base_fee_gwei, fee_mean_7d, netflow_eth, daily_return FROM series_features WHERE fee_spike
