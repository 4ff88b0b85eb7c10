-- uses: join_context
SELECT *, coalesce(block_base_fee_gwei > 1.25 * fee_mean_7d, false) AS fee_spike
FROM (SELECT *, lead(daily_return) OVER (PARTITION BY series_id ORDER BY day) AS next_day_return,
             if(count(block_base_fee_gwei) OVER recent >= 3, avg(block_base_fee_gwei) OVER recent, NULL) AS fee_mean_7d
      FROM join_context
      WINDOW recent AS (PARTITION BY series_id ORDER BY day ROWS 6 PRECEDING))
