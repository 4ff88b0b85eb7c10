SELECT * REPLACE (if(isfinite(block_base_fee_gwei), block_base_fee_gwei, NULL) AS block_base_fee_gwei),
       CASE WHEN block_gas_limit = 0 THEN 0 ELSE block_gas_used / block_gas_limit END AS block_gas_used_ratio
FROM series_network
