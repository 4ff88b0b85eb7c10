-- uses: distinct_flows, judged_responses
SELECT trace_id, f.block_number, direction, base_fee_wei / 1e9 AS base_fee_gwei
FROM distinct_flows f
LEFT JOIN judged_responses r
    ON r.block_number = f.block_number AND reason IS NULL
       AND epoch_us(fetched_at) - epoch_us(block_time) BETWEEN 0 AND 3_600_000_000
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY fetched_at DESC, response_id DESC) = 1
