-- uses: series_cells
WITH periods AS (
    SELECT f.series_id, f.day, metric, count(*) AS pairs,
           CASE WHEN count(*) >= 10 AND min(x) < max(x) AND min(netflow_eth) < max(netflow_eth)
                THEN corr(netflow_eth, x) END AS r
    FROM series_flows f
    JOIN series_cells c ON c.series_id = f.series_id AND c.day BETWEEN f.day - 29 AND f.day
    WHERE metric IN ('daily_return', 'block_base_fee_gwei') AND x IS NOT NULL AND netflow_eth IS NOT NULL
    GROUP BY f.series_id, f.day, metric
)
SELECT series_id, day, coalesce(a.pairs, 0) AS return_pairs, a.r AS return_r, coalesce(b.pairs, 0) AS fee_pairs,
       b.r AS fee_r
FROM series_flows
LEFT JOIN (SELECT * FROM periods WHERE metric = 'daily_return') a USING (series_id, day)
LEFT JOIN (SELECT * FROM periods WHERE metric = 'block_base_fee_gwei') b USING (series_id, day)
