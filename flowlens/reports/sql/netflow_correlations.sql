-- uses: series_cells
SELECT series_id, metric, count(x + netflow_eth) AS pairs,
       CASE WHEN count(DISTINCT x) FILTER (netflow_eth IS NOT NULL) > 1
                 AND count(DISTINCT netflow_eth) FILTER (x IS NOT NULL) > 1
            THEN round(corr(netflow_eth, x), 4) END AS pearson_r
FROM series_cells
WHERE metric LIKE 'block%' OR metric LIKE '%return'
GROUP BY series_id, metric
