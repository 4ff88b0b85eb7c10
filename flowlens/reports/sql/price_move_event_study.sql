-- uses: netflow, rolling_volatility
SELECT if(daily_return > 0, 'up', 'down') AS move, f.day - e.day AS offset_days, count(*) AS observations,
       avg(netflow_eth / (eth_inflow + eth_outflow)) AS mean_imbalance, avg((netflow_eth < 0)::INTEGER) AS outflow_share
FROM rolling_volatility e
JOIN netflow f ON f.series_id = e.series_id AND f.day BETWEEN e.day - 5 AND e.day + 5
WHERE abs(daily_return) > 0.05 AND eth_inflow + eth_outflow > 0
GROUP BY ALL
