-- uses: judged_responses
SELECT block_number, block_time, response_id, gas_used, gas_limit, base_fee_wei, tx_count,
       CASE WHEN gas_limit = 0 THEN 0 ELSE gas_used / gas_limit END AS gas_used_ratio,
       base_fee_wei / 1e9 AS base_fee_gwei
FROM block_index
JOIN judged_responses USING (block_number)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY fetched_at DESC, response_id DESC) = 1
