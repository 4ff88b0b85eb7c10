-- uses: netflow_regimes, join_context
SELECT series_id, regime, threshold, count(*) AS day_count, avg(block_base_fee_gwei) AS mean_base_fee_gwei,
       avg(block_tx_count) AS mean_tx_count
FROM netflow_regimes
JOIN join_context USING (series_id, day)
WHERE regime IS NOT NULL
GROUP BY ALL
