-- uses: join_context, coerce_numeric
SELECT v.series_id, if(v.price_usd > p.price_usd, 'up', 'down') AS trend,
       if(rolling_vol_7d > 0.025, 'high', 'low') AS volatility, count(*) AS day_count,
       sum(netflow_eth) AS total_netflow_eth, avg(netflow_eth) AS mean_netflow_eth,
       avg((netflow_eth < 0)::INTEGER) AS outflow_share
FROM join_context v
JOIN coerce_numeric p ON p.series_id = v.series_id AND p.day = v.day - 7
WHERE netflow_eth + rolling_vol_7d + v.price_usd + p.price_usd IS NOT NULL
GROUP BY ALL
