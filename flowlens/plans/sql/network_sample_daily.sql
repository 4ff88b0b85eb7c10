-- uses: exchange_flows_daily, blocks_decode
WITH chosen AS (
    SELECT day, block_number
    FROM exchange_flows_daily
    JOIN block_index ON block_time <= (day + TIME '12:00:00') AT TIME ZONE 'UTC'
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY block_time DESC, block_number DESC) = 1
)
SELECT day, block_number AS sample_block_number, tx_count AS block_tx_count, gas_used AS block_gas_used,
       gas_limit AS block_gas_limit, gas_used_ratio AS block_gas_used_ratio, base_fee_gwei AS block_base_fee_gwei
FROM chosen
JOIN blocks_decode USING (block_number)
