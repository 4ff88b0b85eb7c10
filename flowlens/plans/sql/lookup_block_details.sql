-- uses: asof_noon_block, blocks_decode
SELECT n.*,
       CASE WHEN sample_block_number IS NULL THEN 'no_block'
            WHEN sample_block_number NOT IN (SELECT block_number FROM block_responses) THEN 'no_response'
            WHEN response_id IS NULL THEN 'invalid_response'
            ELSE 'sampled' END AS status,
       response_id, tx_count AS block_tx_count, gas_used AS block_gas_used, gas_limit AS block_gas_limit,
       gas_used_ratio AS block_gas_used_ratio, base_fee_gwei AS block_base_fee_gwei
FROM asof_noon_block n
LEFT JOIN blocks_decode ON block_number = sample_block_number
