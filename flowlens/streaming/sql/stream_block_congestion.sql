-- uses: blocks_decode
SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS blocks, sum(tx_count)::BIGINT AS tx_count,
       avg(gas_used_ratio) AS mean_gas_used_ratio, avg(base_fee_gwei) AS mean_base_fee_gwei,
       max(base_fee_gwei) AS max_base_fee_gwei
FROM blocks_decode
GROUP BY ALL
