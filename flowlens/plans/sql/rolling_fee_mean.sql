-- uses: series_features
SELECT series_id, day, block_base_fee_gwei, fee_mean_7d, fee_spike FROM series_features
