-- uses: exchange_flows_daily, price_history_daily, fact_price, network_sample_daily
SELECT unnest(['flow_csv', 'flow_fact', 'joined_view', 'analysis_csv']) AS output, count(*) AS row_count,
       min(day) AS first_day, max(day) AS last_day, sum(eth_inflow) AS measure_sum
FROM exchange_flows_daily
UNION ALL
SELECT 'price_csv', count(*), min(day), max(day), sum(price_usd) FROM price_history_daily
UNION ALL
SELECT 'price_fact', count(*), min(day), max(day), sum(price_usd) FROM fact_price
UNION ALL
SELECT unnest(['network_csv', 'network_fact']), count(*), min(day), max(day), sum(block_base_fee_gwei)
FROM network_sample_daily
