SELECT lag(block_time) OVER chain AS stalled_at, block_time AS resumed_at, lag(block_number) OVER chain AS last_block,
       block_number AS next_block, (epoch_us(block_time) - lag(epoch_us(block_time)) OVER chain) / 1e6 AS stall_seconds
FROM block_index
WINDOW chain AS (ORDER BY block_time, block_number)
QUALIFY stall_seconds > 3 * 3600
