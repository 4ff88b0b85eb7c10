WITH days AS (
    SELECT unnest(generate_series(min(block_time AT TIME ZONE 'UTC')::DATE, max(block_time AT TIME ZONE 'UTC')::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM block_index
), noons AS (
    SELECT day, (day + TIME '12:00:00') AT TIME ZONE 'UTC' AS noon FROM days
)
SELECT day, block_number AS sample_block_number, block_time,
       (epoch_us(noon) - epoch_us(block_time)) // 1000000 AS lag_seconds
FROM noons
LEFT JOIN block_index ON block_time <= noon
QUALIFY row_number() OVER (PARTITION BY day ORDER BY block_time DESC, block_number DESC) = 1
