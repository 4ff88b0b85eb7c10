-- uses: warehouse_build
SELECT *, lead(daily_return) OVER (ORDER BY day) AS next_day_return,
       coalesce(count(block_base_fee_gwei) OVER recent >= 3
                AND block_base_fee_gwei > 1.25 * avg(block_base_fee_gwei) OVER recent, false) AS fee_spike
FROM warehouse_build
WINDOW recent AS (ORDER BY day ROWS 6 PRECEDING)
