-- A netflow is at or below the 0.2 quantile exactly if at most a fifth of the other values are smaller.
-- uses: netflow, netflow_quantile
SELECT series_id, day, netflow_eth, threshold,
       CASE WHEN netflow_eth IS NULL THEN NULL
            WHEN 5 * (rank() OVER (PARTITION BY series_id ORDER BY netflow_eth NULLS LAST) - 1)
                 <= count(netflow_eth) OVER (PARTITION BY series_id) - 1 THEN 'outflow'
            ELSE 'normal' END AS regime
FROM netflow
JOIN netflow_quantile USING (series_id)
