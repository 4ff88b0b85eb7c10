-- uses: exchange_flows_daily, network_sample_daily, fact_price
SELECT * EXCLUDE (block_gas_used, block_gas_limit)
FROM exchange_flows_daily
LEFT JOIN network_sample_daily USING (day)
LEFT JOIN fact_price USING (day)
