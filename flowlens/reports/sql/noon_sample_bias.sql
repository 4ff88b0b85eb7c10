-- uses: blocks_decode, lookup_block_details
SELECT day, count(*) AS blocks, avg(base_fee_gwei) AS mean_fee_gwei, median(base_fee_gwei) AS median_fee_gwei,
       avg(gas_used_ratio) AS mean_gas_used_ratio, block_base_fee_gwei AS sample_fee_gwei,
       block_gas_used_ratio AS sample_gas_used_ratio,
       avg((base_fee_gwei <= block_base_fee_gwei)::INTEGER) AS sample_fee_rank
FROM blocks_decode b
JOIN lookup_block_details ON day = (b.block_time AT TIME ZONE 'UTC')::DATE
GROUP BY ALL
