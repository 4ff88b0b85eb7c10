-- uses: netflow, rolling_volatility
SELECT f.series_id, lag_days, count(netflow_eth + daily_return) AS pairs,
       CASE WHEN count(netflow_eth + daily_return) >= 3
                 AND count(DISTINCT daily_return) FILTER (netflow_eth IS NOT NULL) > 1
                 AND count(DISTINCT netflow_eth) FILTER (daily_return IS NOT NULL) > 1
            THEN corr(netflow_eth, daily_return) END AS pearson_r
FROM (SELECT *, unnest(range(-7, 8)) AS lag_days FROM netflow) f
LEFT JOIN rolling_volatility r ON r.series_id = f.series_id AND r.day = f.day + lag_days::INTEGER
GROUP BY f.series_id, lag_days
